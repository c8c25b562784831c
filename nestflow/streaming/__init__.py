"""Structured Streaming jobs: topic messages and arriving feed files."""
