"""Generic DataFrame operators: deduplication, grouping, windows and top-k."""
