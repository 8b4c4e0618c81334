"""Jobs that write results: partitioned outputs, incremental appends and merges."""
