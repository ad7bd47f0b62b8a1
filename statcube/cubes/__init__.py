"""Sparse statistical cubes in JSON-stat documents: validation, decoding, encoding and profiling.

The larger column expressions here are cached. Building them takes thousands of calls into the JVM,
which a stream would otherwise repeat for every micro-batch.
"""
