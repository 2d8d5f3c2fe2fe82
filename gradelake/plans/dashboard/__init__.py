"""The fifteen reports of the exam dashboard."""
