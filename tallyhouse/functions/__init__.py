"""Column expressions for parsing, formatting, time arithmetic and tail probabilities."""
