"""Preparation of text corpora for language models: filters, deduplication, archives, tokens."""
