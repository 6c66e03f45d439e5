"""Incremental multi-table loads that can resume after an interruption."""
