"""Collect, store, audit and report hourly weather readings and ad spend with PySpark."""

__version__ = "0.2.0"
