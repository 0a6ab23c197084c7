"""What Python workers do between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa


def tidy(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches, after which Arrow's spare memory goes back to the system.

    Python workers outlive their tasks; without this each would hold on to the most it ever used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run
