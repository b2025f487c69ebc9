"""Jobs: multi-step plans that read tables, run several operators and write results."""
