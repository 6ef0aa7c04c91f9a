"""Readers for landed tables, raw feed pages and feed files."""
