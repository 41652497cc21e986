"""Operators for preparing text corpora: deduplication, filtering, tokens, packing and archives."""
