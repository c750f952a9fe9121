"""Queries that run each streaming job over a stored table in several micro-batches."""
