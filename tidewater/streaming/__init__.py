"""Structured Streaming forms of the ingest and of raw-table delivery."""

__all__ = []
