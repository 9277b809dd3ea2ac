"""Structured Streaming jobs over landing files: fact inserts, serving tables, bars, alerts,
summaries and page ingestion. Each drains the files available now (``availableNow``), keeps its
progress in a checkpoint under the shared root, and writes idempotently per micro-batch."""
