"""Operators that prepare text corpora for model training: deduplication, filtering, scoring, encoding, packing."""
