"""Composite jobs: several operators run together over shared, written intermediate tables."""
