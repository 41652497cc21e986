"""DataFrame-in, DataFrame-out operators with column names and thresholds as parameters."""
