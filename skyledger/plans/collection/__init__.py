"""Queries that call the weather API and parse its responses into tables."""
