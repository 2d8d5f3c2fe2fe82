"""Current-state tables merged from the bronze change log."""
