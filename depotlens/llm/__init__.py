"""Operators for preparing text corpora: counting, deduplicating, filtering, scoring, mixing and packing documents."""
