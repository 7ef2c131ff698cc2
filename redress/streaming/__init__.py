"""Structured Streaming ingestion of the daily update batches."""
