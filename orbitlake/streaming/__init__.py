"""Structured Streaming jobs: catalogue indexing, new-scene reports, log outcomes and ingestion."""
