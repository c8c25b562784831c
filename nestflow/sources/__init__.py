"""Readers: stored tables, JSON lines, JSON array files, slogan files, literal records."""
