"""Relational building blocks: the interaction log, the temporal split, candidate
pools, ranking and ranking metrics."""
