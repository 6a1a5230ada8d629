"""Column expressions for the scalar and list fields in catalogue dumps."""
