"""Jobs that run operators iteratively or in sequence, check stop criteria, and persist results."""
