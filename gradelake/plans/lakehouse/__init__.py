"""End-to-end lakehouse pipeline, from broker messages to a report."""
