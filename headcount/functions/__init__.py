"""Column expressions shared by the operators: calendar, labels, statistics and payloads."""
