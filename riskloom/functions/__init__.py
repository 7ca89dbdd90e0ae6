"""Column expressions: arithmetic, random values, CSV fields, JSON payloads and prediction outcomes."""
