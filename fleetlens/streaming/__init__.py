"""Structured Streaming: continuous ingest of landed files and running summaries."""
