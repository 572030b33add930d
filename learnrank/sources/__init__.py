"""Schemas, readers and writers of the source tables, splits and results."""
