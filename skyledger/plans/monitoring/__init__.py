"""Health monitoring for ingestion runs."""
