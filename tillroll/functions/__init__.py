"""Column expressions: text cleaning, lenient dates and reproducible hashing."""
