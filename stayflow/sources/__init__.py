"""Sources and sinks: feed tables, CSV files, API pages and catalog tables."""
