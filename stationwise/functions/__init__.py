"""Column expressions shared by the operators: time arithmetic, exact rounding, sequences."""
