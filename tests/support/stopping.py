"""Fault injection that fails a job at a chosen write to simulate a cluster failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from statcube.warehouse.table import Table

_STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped_while_writing(table_path: str) -> Iterator[None]:
    """Fail the tasks that write the given warehouse table and assert that the block raises."""
    original_write = Table._write

    def failing_write(table: Table, df, *args):
        if table.path.endswith(f"/{table_path}"):
            df = df.withColumn("stop", F.raise_error(_STOP_MESSAGE).cast("string"))
        return original_write(table, df, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_STOP_MESSAGE
    ):
        patch.setattr(Table, "_write", failing_write)
        yield
