"""Partitioned and clustered copies of the large tables."""
