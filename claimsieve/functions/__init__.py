"""Column expressions: claim arithmetic, text parsing and helpers for wide tables."""
