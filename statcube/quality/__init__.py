"""Data quality checks. Each returns its failing rows, so an empty result means it passed."""
