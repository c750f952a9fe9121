"""Queries that store and maintain historical readings."""
