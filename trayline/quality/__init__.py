"""Data-quality reports and repairs of stored tables."""
