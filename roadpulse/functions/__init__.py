"""Column functions: text parsing, grid placement and log-line extraction."""
