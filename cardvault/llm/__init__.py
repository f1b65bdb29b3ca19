"""Operators that prepare text corpora for training: filters, deduplication, search, encoding."""
