"""Models for imputing missing values, benchmarking prices and clustering suppliers."""
