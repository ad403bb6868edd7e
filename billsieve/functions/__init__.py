"""Column expressions for text, money, dates, file names, labels and JSON."""
