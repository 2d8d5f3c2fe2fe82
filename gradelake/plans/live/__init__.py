"""Dashboard panels, windowed aggregations and alerts updated from the change stream."""
