"""Structured Streaming jobs: continuous comment ingestion and incremental crawl-log folding."""
