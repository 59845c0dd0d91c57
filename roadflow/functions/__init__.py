"""Column expressions shared by the operators: calendar, rounding, labels."""
