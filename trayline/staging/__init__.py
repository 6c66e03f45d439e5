"""Load raw files into flat staging tables: ingestion, compaction, fan-out, routing and retention."""
