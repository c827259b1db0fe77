"""Column expressions for timestamps, money, type coercion and business rules."""
