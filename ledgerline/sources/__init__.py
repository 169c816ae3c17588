"""Readers: stored tables, landing JSON files, the message topic, the lake, text files."""
