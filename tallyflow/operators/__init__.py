"""Domain-independent DataFrame operators. To tolerate data skew, none sends all rows for a key to a single task."""
