"""Column expressions for numbers, timestamps, topic names and chip registers."""
