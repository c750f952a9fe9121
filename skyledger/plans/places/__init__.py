"""Geospatial proximity queries."""
