"""Column expressions for consistent handling of text, timestamps, numbers and JSON payloads."""
