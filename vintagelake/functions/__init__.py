"""Column expressions: text, time and JSON helpers."""
