"""DataFrame-in, DataFrame-out operators over catalog tables."""
