"""Packing documents into training sequences of fixed length, by the sum-of-squares rule.

Only documents longer than a sequence are cut; the piece that is shorter than a sequence comes
first. A piece goes into the open sequence that leaves the smallest sum of squared
counts of open sequences per remaining gap. That keeps gaps of all sizes in stock, so that later
pieces close sequences exactly. A new sequence opens only when no open one has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpanel.llm.batches import text_slices
from laborpanel.llm.byte_tokens import document_encoder
from laborpanel.storage import new_run_folder

# Pieces packed together. A group leaves a few sequences partly empty, one in thousands here.
PIECES_PER_GROUP = 32_768
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    NULL texts count as empty and hold ``end_id`` alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = document_encoder(tokenizer)
        end = np.array([end_id], dtype="<u4")
        for rows, texts in text_slices(batches):
            out = []
            for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoder.encode(texts)):
                ids = np.append(ids, end)
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    out.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b])))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(values, kind)
                    for values, kind in zip(
                        zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                    )
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(pieces, PIECE_SCHEMA)


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` for each length, placed in the given order.

    Among equally good places the smallest gap wins, which is best fit.
    """
    open_with = np.zeros(capacity + 1, dtype=np.int64)  # open sequences per remaining gap
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    opened, never = 0, np.iinfo(np.int64).max
    for k, length in enumerate(lengths.tolist()):
        # Half the change of the sum when a gap g shrinks to g - length; a gap of 0 is closed.
        change = open_with[: capacity + 1 - length] - open_with[length:] + 1
        change[0] = -open_with[length]
        change[open_with[length:] == 0] = never
        best = int(change.argmin())
        if change[best] < never:
            gap = best + length
            where = by_gap[gap].pop()
            open_with[gap] -= 1
        else:
            gap, where = capacity, opened
            opened += 1
        sequence[k], offset[k] = where, capacity - gap
        if gap > length:
            by_gap[gap - length].append(where)
            open_with[gap - length] += 1
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 1024,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack every text of ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    Returns each piece with its ``sequence_id`` and its ``offset`` there; offsets leave no gap.
    Pieces are dealt into groups of about ``pieces_per_group`` by hash, whatever their source, and
    each group is packed alone, longest piece first. Repeated rows are packed as often as they
    occur; a NULL ``doc_id`` is kept. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    stored = new_run_folder(spark, "token-pieces")
    token_pieces(docs, tokenizer, end_id, capacity).write.parquet(stored)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(stored)
    groups = max(1, -(-pieces.count() // pieces_per_group))

    def pack(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(
            ["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable"
        )
        sequence, offset = place_by_squares(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence + (key[0] << 32), offset=offset)[
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
        ]

    return pieces.groupBy(
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("packing_group")
    ).applyInPandas(pack, PIECE_SCHEMA + ", sequence_id long, offset long")
