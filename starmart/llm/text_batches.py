"""Arrow batches cut by the bytes of their texts, so that a task's memory does not depend on how long texts are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_BYTES = 8 << 20


def cut_by_bytes(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = MOST_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows in order, in batches with at most ``most`` bytes of ``column`` each, or with a single row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        row = 0
        while row < len(batch):
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(row, stop - row)
            row = stop
