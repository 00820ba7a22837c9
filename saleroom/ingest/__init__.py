"""Jobs that ingest event pages, sale feeds and CSV samples into a store."""
