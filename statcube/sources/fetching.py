"""Fetch documents by URL from within Spark tasks."""

from __future__ import annotations

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from statcube.session import prepare_python_workers

# HTTP status codes that indicate a transient, retryable failure.
_TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)
_RESULT_SCHEMA = pa.schema(
    {"body": pa.string(), "error": pa.string(), "fetched_at": pa.timestamp("us")}
)


@dataclass(frozen=True)
class Fetcher:
    """An HTTP client that sends at most `tasks * threads_per_task` concurrent requests."""

    tasks: int = 2
    threads_per_task: int = 5
    timeout_seconds: float = 120
    attempts: int = 3
    first_pause_seconds: float = 1

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each row's `url`, adding `body` (null on failure), `error` and `fetched_at`.

        Every evaluation of the result repeats the requests, so materialize it before reuse.
        """
        prepare_python_workers(requests.sparkSession)
        schema = f"{requests.schema.toDDL()}, body string, error string, fetched_at timestamp_ntz"
        return requests.repartition(self.tasks, "url").mapInArrow(
            self._fetch_batches, schema
        )

    def get(self, url: str) -> tuple[str | None, str | None]:
        """Fetch `url`, retrying transient errors with exponential backoff.

        Returns `(body, None)` on success, or `(None, error)` with the last attempt's error message.
        """
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                with urlopen(url, timeout=self.timeout_seconds) as response:
                    return response.read().decode(), None
            except (OSError, HTTPException, ValueError) as error:
                last_error = error
            if not _is_transient(last_error):
                break
        return None, f"{type(last_error).__name__}: {last_error}"

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch and yield documents in small chunks to bound each task's memory usage."""
        with ThreadPoolExecutor(self.threads_per_task) as pool:
            for batch in batches:
                for start in range(0, len(batch), self.threads_per_task):
                    chunk = batch.slice(start, self.threads_per_task)
                    bodies, errors = zip(*pool.map(self.get, chunk["url"].to_pylist()))
                    timestamps = [datetime.now(UTC).replace(tzinfo=None)] * len(chunk)
                    for field, values in zip(
                        _RESULT_SCHEMA, (bodies, errors, timestamps)
                    ):
                        chunk = chunk.append_column(field, pa.array(values, field.type))
                    yield chunk


def _is_transient(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code in _TRANSIENT_STATUSES
    cause = getattr(error, "reason", error)
    return isinstance(cause, TimeoutError | ConnectionError | HTTPException)
