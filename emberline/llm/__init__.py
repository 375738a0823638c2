"""Corpus preparation for language models: filters, near-copy removal, scans, mixing, tokens."""
