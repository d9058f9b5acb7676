"""Readers for tables and raw dumps, line parsers, and file sinks."""
