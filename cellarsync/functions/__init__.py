"""Column expressions, text encoders and executor-side array helpers."""
