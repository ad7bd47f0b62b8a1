"""Streaming jobs that incrementally update a warehouse.

These jobs accept arbitrarily late records, so no watermark could expire their state. They therefore
keep it in warehouse tables, where it can also be queried, rather than in Spark's state store.
"""
