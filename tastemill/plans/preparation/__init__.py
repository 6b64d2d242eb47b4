"""Rating ingestion and incremental updates."""
