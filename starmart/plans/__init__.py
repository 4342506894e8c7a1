"""The food-truck sales mart: staging, history, dimensions, facts, checks, metrics, reports."""
