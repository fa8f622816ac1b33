"""Column-level helpers: calendar attributes, date keys and Student t probabilities."""
