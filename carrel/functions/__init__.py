"""Column expressions for late fees, PII masking, JSON type conversion, deterministic random values and timestamps."""
