"""Column expressions (text, dates, counts, URLs) and the HTML extraction helper."""
