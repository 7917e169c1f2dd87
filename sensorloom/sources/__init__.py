"""Readers and writers for platform tables, topics, payload formats and stored tables."""
