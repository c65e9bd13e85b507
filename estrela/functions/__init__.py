"""Column expressions: text and byte clean-up, month names, date labels and keys."""
