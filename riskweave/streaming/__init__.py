"""Structured Streaming jobs: log ingest, running counts, list refresh, rescoring."""
