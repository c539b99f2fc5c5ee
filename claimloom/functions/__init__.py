"""Column expressions: text and number parsing, exact ratios, cohorts and measures."""
