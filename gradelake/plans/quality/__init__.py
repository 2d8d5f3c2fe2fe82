"""Quarantine, data quality reports and checks on the message log."""
