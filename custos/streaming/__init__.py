"""Structured Streaming jobs: schema-evolving bronze ingest, hourly event-time
counts with a watermark, and streamed policy upserts."""
