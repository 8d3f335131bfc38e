"""Prepare a text corpus for training language models: filter, deduplicate, mix and tokenize.

Nothing else in the library depends on this subpackage.
"""
