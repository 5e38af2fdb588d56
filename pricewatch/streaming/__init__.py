"""Structured Streaming versions of the capture ingest and the per-product summaries."""
