"""Taking Arrow batches a few rows at a time, so that Python holds little besides Spark's own batch."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``rows`` at once. Free memory goes back to the system at the
    end: a task's process stays and shares its executor with others."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()
