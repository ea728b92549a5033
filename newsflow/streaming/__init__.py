"""Structured Streaming jobs: file ingest, the keyed quantizer and network aggregates."""
