"""Data sources: input tables, raw files, the weather API and ad platform feeds."""
