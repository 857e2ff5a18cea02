"""Column expressions: URL parts, great-circle distance, surrogate keys, null-safe arithmetic."""
