"""Readers and writers: stored tables, CSV files, JSON arrays, document files."""
