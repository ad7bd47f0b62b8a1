"""The publisher's catalog: weekly snapshots of JSON files that list datasets in nested folders.

A catalog file is a row with `file_id`, `snapshot_at` and the JSON text in `body`.
"""
