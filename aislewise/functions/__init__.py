"""Column expressions: text cleaning, number parsing, exact statistics and labels."""
