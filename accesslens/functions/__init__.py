"""Column expressions: rounding, calendar fields, the rule score and measures."""
