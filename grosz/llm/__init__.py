"""Operators for preparing text corpora: cleaning, scoring, deduplication, search and packing."""
