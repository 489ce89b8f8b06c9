"""Data-quality checks and load run monitoring."""
