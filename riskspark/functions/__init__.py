"""Column expressions: dates, rounding, keyed random numbers, formulas, arrays, integers."""
