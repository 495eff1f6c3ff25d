"""Token files: the ids of all documents in id order, Simple-8b coded, written and read by Spark.

A token file is a folder of Parquet parts. Each row is a segment: a run of whole documents with
their lengths and the coded ids of all of them together. Parts and segments follow ascending
``doc_id``; Spark's committer publishes a part only when its task has succeeded, so a lost
executor leaves no half-written segment behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpanel.llm import word_aligned
from laborpanel.llm.batches import text_slices
from laborpanel.llm.byte_tokens import document_encoder

SEGMENT_SCHEMA = (
    "part int, part_start long, n_tokens long, doc_ids array<long>, lengths array<long>,"
    " words binary, block_offsets array<int>, escaped binary"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) into a token file at ``path``.

    ``end_id`` closes each document. NULL texts count as empty, so they hold ``end_id`` alone.
    Documents with a NULL ``doc_id`` come first; rows that repeat an id are kept side by side.
    Other columns are ignored. An empty table gives a folder without segments.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = document_encoder(tokenizer)
        end = np.array([end_id], dtype="<u4")
        part, done = TaskContext.get().partitionId(), 0
        for rows, texts in text_slices(batches):
            ids = [np.append(x, end) for x in encoder.encode(texts)]
            together = np.concatenate(ids)
            words, offsets, escaped = word_aligned.encode(together)
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part], pa.int32()),
                    "part_start": pa.array([done], pa.int64()),
                    "n_tokens": pa.array([len(together)], pa.int64()),
                    "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                    "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    "block_offsets": pa.array([offsets], pa.list_(pa.int32())),
                    "escaped": pa.array([escaped.astype("<u8").tobytes()], pa.binary()),
                }
            )
            done += len(together)

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(segments, SEGMENT_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_segments(spark: SparkSession, path: str) -> DataFrame:
    """Segments of a token file with ``start``: ids in the whole file before the segment."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per written part, so the side that is broadcast grows with tasks, not with rows.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("held")).collect()
    starts, before = [], 0
    for row in sorted(parts, key=lambda r: r["part"]):
        starts.append((row["part"], before))
        before += row["held"]
    starts = spark.createDataFrame(starts, "part int, before long")
    return stored.join(F.broadcast(starts), "part").select(
        (F.col("before") + F.col("part_start")).alias("start"),
        "doc_ids", "lengths", "words", "escaped",
    )


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: where its ids start, how many they are, and their crc32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, words, escaped in zip(*map(iter, batch.columns)):
                ids = word_aligned.decode(
                    np.frombuffer(words.as_py(), "<u8"), np.frombuffer(escaped.as_py(), "<u8")
                ).astype("<u4")
                ends = np.cumsum(lengths.as_py())
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(doc_ids.as_py(), pa.int64()),
                        "start": pa.array(starts + start.as_py(), pa.int64()),
                        "n_tokens": pa.array(ends - starts, pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    return read_token_segments(spark, path).mapInArrow(documents, DOCUMENT_SCHEMA)
