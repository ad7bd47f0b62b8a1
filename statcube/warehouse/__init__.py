"""The warehouse: a folder of Parquet tables that jobs read and write."""

from statcube.warehouse.layout import UnknownRelationError, Warehouse

__all__ = ["UnknownRelationError", "Warehouse"]
