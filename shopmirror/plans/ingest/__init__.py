"""Jobs that ingest live tables into snapshots, and the full pipeline from ingestion to reports."""
