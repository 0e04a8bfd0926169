"""Structured Streaming jobs: first row per product across batches, CSV inbox loading."""
