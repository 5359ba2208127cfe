"""Structured Streaming versions of the detectors and of connection ingestion."""
