"""Operators for preparing language-model training text: deduplication, filtering, extraction, tokenising, scoring."""
