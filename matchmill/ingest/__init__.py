"""Ingestion of raw API responses: ladders, match histories and match documents."""
