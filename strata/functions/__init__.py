"""Column expressions for time, text and numeric rules, plus UDF helpers."""
