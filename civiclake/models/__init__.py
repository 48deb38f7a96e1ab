"""Models that impute missing request fields and support crew planning."""
