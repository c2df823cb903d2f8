"""Column expressions for cleaning, parsing and ranking, using only Spark built-in functions."""
