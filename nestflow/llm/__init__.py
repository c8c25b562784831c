"""Preparation of language-model training text: deduplication, scoring, mixing, formats."""
