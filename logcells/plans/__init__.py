"""End-to-end jobs that read a source, transform it and update a table."""
