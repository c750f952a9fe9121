"""Storage layer: atomically published Parquet tables and scratch space."""
