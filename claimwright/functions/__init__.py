"""Column expressions: text cleanup, dates, money, payload maps and names."""
