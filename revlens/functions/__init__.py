"""Column expressions: text measures, tokens, review times and keyed hashing."""
