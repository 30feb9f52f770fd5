"""Column expressions: parsing rules for logs, feeds and trajectories, and evaluate_once."""
