"""Label ingestion."""
