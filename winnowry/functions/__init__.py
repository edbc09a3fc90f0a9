"""Column expressions that parse and normalize amounts, dates, text and CSV records."""
