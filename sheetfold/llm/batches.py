"""Arrow batches of texts, in parts of which a task can hold several copies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Rows are taken this many bytes at a time, about.
PART_BYTES = 1 << 20


def in_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of the batches in their order, in parts of about ``PART_BYTES`` (one row at least)."""
    for batch in batches:
        rows = max(1, batch.num_rows * PART_BYTES // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
