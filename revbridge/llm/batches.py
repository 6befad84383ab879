"""Arrow batches cut to a bounded amount of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in batches of at most ``limit`` bytes of text in ``column``.

    Work arrays over a batch are several times its text, so this bounds the memory of a task whatever the
    number of rows in a batch. A single longer text is a batch of its own. Empty batches are left out.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            read = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, read + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop
