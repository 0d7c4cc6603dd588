"""Readers and parsers of the landed market tables and raw vendor files."""
