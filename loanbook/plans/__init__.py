"""The tables and reports, each a DataFrame plan over the raw tables."""
