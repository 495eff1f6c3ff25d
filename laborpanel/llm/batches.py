"""Walking Arrow batches of documents in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once inside a task; longer documents form a piece of their own.
CHARS_AT_ONCE = 4_000_000


def row_slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHARS_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """Each batch cut into runs of rows with about ``size`` bytes in ``column``.

    Rows keep their order and none is cut.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_pylist()
        start = total = 0
        for row, length in enumerate(sizes):
            if total and total + length > size:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += length
        if start < len(sizes):
            yield batch.slice(start)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", chars: int = CHARS_AT_ONCE
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """``row_slices`` with their texts, NULL texts as empty strings."""
    for part in row_slices(batches, column, chars):
        yield part, [text or "" for text in part[column].to_pylist()]
