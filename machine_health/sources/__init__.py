"""Readers and writers for readings, messages and tables."""
