"""Column expressions: JSON field resolution, value cleaning and business rules."""
