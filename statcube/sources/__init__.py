"""Readers and writers for systems outside the warehouse: files, the publisher and databases."""
