"""Column expressions for cleaning, hash-based randomness and model metrics. None of them triggers a Spark job."""
