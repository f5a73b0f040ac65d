"""Structured Streaming jobs: incremental ingest of genotype shards."""
