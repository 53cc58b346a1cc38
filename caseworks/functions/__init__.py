"""Column expressions shared by the operators: rules, dates, text and hashes."""
