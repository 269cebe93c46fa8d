"""Column expressions for type conversion, data cleaning, row fingerprints and sort keys."""
