"""Column functions: business rules, text handling and surrogate keys."""
