"""Column functions built from native Spark expressions. They never raise on malformed input."""
