"""Structured Streaming: continuous ingest of landed reports and live views of the readings."""
