"""Ingestion of broker messages and parsing of the bronze log."""
