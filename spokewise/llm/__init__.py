"""Operators that prepare large text corpora: filtering, deduplication, scoring, tokenising."""
