"""Data quality checks for API responses and stored readings."""
