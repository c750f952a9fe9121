"""Weather reporting queries."""
