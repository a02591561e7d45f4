"""Structured Streaming versions of the curated load and the daily reports."""
