"""Models fitted to the exam data."""
