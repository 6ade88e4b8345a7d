"""A retail bank's bronze, silver and gold warehouse on Spark, and the analytics built on it."""
