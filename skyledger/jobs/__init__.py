"""Batch jobs that update warehouse tables. Each is safe to interrupt and rerun."""
