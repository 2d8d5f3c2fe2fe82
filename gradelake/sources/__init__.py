"""Batch and streaming readers for the message broker and for directories of tables."""
