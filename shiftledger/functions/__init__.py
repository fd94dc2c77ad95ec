"""Column expressions: dates, the fiscal calendar, text, punches and ordered aggregates."""
