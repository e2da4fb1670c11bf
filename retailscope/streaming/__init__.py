"""Structured Streaming jobs: CSV ingest, a live KPI strip, and a current-customer snapshot."""
