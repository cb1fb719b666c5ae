"""Column expressions: periods, exact rounding, text parsing and display formatting."""
