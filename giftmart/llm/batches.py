"""Arrow batches in smaller portions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def small_batches(batches: Iterator[pa.Array], rows: int = 1000) -> Iterator[pa.Array]:
    """The same rows, at most ``rows`` at a time, so that a worker holds few encoded texts at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()  # the worker waits for its next task, maybe for long
