"""Preparation of text corpora for language-model training: duplicates, contamination, quality, packing."""
