"""Sinks that write cells to a cell table, sorted bulk files or a caller-supplied client."""
