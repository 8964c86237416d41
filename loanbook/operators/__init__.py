"""Reusable DataFrame operators: pairing, keyed merges and data-quality checks."""
