"""Structured Streaming jobs: continuous ingest of arriving resources and continuous question answering."""
