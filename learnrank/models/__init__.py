"""Recommenders. A model turns candidate (user, item) pairs into scored pairs; the
shared harness in ``learnrank.operators.ranking`` removes seen items and ranks."""
