"""Jobs that maintain persistent tables. Each takes its paths as arguments and is safe to rerun after a crash."""
