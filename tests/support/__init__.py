"""Shared test utilities: assertions, synthetic tables and brute-force query implementations."""
