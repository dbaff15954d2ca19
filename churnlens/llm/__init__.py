"""Operators for preparing text corpora: cleaning, de-duplication, scoring, counting and packing."""
