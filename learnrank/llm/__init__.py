"""Preparation of text corpora for language-model training: filtering, deduplication, mixing, token counting, packing, formatting and storage."""
