"""Checkpointed jobs that consume a message stream and incrementally update tables."""
