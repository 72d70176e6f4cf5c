"""Column -> Column rules of the flight feed, built from Spark's built-in functions."""
