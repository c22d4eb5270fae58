"""Dashboard reports and data-quality checks over the three stored tables."""
