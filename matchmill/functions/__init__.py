"""Column expressions shared across jobs, so that each business rule is defined once."""
