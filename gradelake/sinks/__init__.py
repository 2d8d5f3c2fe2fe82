"""Table sinks and their write strategies."""
