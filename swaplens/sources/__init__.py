"""Readers for the service's tables and its saved listing responses."""
