"""Brute-force Python versions of the JSON and XML queries, which are hard to express in SQL.

Each query function takes a data directory and returns the rows of the query with the same name.
"""
