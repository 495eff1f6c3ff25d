"""Removing passages that occurred earlier in the collection.

Windows of the required length are grouped by hash across all documents; adjacent repeated windows
join into maximal repeats. Anchors filter the windows first: winnowing picks short runs of words such
that two equal windows always hold the same anchor at the same place, so a window whose anchor occurs
once can't repeat and is not sent.

Matching works without pairs. A task settles repeats among its own documents and sends on one row
for each distinct anchor or window, so a passage that a third of all documents share costs one row
per slice of text, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.llm.batches import text_slices
from laborpanel.llm.hashed_words import hash_runs, hash_words, word_bounds

ANCHOR_WORDS = 8
_MATCH_SCHEMA = "hash long, doc_id long, place int, settled array<int>"
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Windows:
    """Anchors and windows of the documents of one slice of text."""

    def __init__(self, texts: list[str], window: int):
        self.words, self.first = hash_words([t.encode() for t in texts])
        self.document = np.repeat(np.arange(len(texts)), np.diff(self.first))
        short = min(ANCHOR_WORDS, window)
        runs = hash_runs(self.words, short)
        count = max(len(self.words) - window + 1, 0)
        ends = self.first[1:][self.document[:count]]
        self.starts = np.flatnonzero(np.arange(count) + window <= ends)
        least = np.full(count, _NEVER)
        anchor = np.zeros(count, dtype=np.int64)
        for step in range(window - short + 1):  # the last of equal minima is the anchor
            here = runs[step : step + count]
            better = here <= least
            least[better] = here[better]
            anchor[better] = np.flatnonzero(better) + step
        self.anchor = anchor[self.starts]
        self.runs, self.size = runs, window

    def places(self, at: np.ndarray) -> np.ndarray:
        return at - self.first[self.document[at]]


def _match_rows(hashes, doc_ids, places, settle: Callable) -> Iterator[pa.RecordBatch]:
    """One row per distinct hash, its earliest place; the places ``settle`` picks, per document.

    ``settle`` gets each row's group, the groups' sizes and whether the row is a group's earliest.
    """
    if not len(hashes):
        return
    order = np.lexsort((places, doc_ids, hashes))
    hashes, doc_ids, places = hashes[order], doc_ids[order], places[order]
    fresh = np.append(True, hashes[1:] != hashes[:-1])
    group = np.cumsum(fresh) - 1
    head = np.flatnonzero(fresh)
    earliest = (doc_ids == doc_ids[head][group]) & (places == places[head][group])
    done = np.flatnonzero(settle(group, np.bincount(group), earliest))
    done = done[np.lexsort((places[done], doc_ids[done]))]
    owners, starts = np.unique(doc_ids[done], return_index=True)
    lists = pa.ListArray.from_arrays(
        pa.array(np.append(starts, len(done)), pa.int32()), pa.array(places[done], pa.int32())
    )
    names = ["hash", "doc_id", "place", "settled"]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(hashes[head].view(np.int64)),
            pa.array(doc_ids[head], pa.int64()),
            pa.array(places[head], pa.int32()),
            pa.nulls(len(head), pa.list_(pa.int32())),
        ],
        names=names,
    )
    yield pa.RecordBatch.from_arrays(
        [pa.array(owners, pa.int64()), pa.array(owners, pa.int64()),
         pa.nulls(len(owners), pa.int32()), lists],
        names=names,
    )


def _per_document(matched: DataFrame, name: str) -> DataFrame:
    return matched.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.coalesce("settled", F.array("place")))).alias(name)
    )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or sooner in the same document. All
    windows are judged on the texts as given. Returns ``doc_id``, the ``text`` without those words
    (white space between the others stays), ``n_words`` before removal and ``n_removed``.

    NULL texts stay NULL and have no words. Documents with a NULL ``doc_id`` are returned whole
    and are not compared. Rows that share a ``doc_id`` are one document, returned as often as it
    occurs. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, chars=1_000_000):
            slice_ = _Windows(texts, window)
            at = np.unique(slice_.anchor)
            doc_ids = rows["doc_id"].to_numpy()[slice_.document[at]]
            yield from _match_rows(
                slice_.runs[at], doc_ids, slice_.places(at), lambda group, size, _: size[group] > 1
            )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, chars=1_000_000):
            slice_ = _Windows(texts, window)
            seed = np.zeros(len(slice_.words) + 1, dtype=bool)
            for first, end, places in zip(
                slice_.first, slice_.first[1:], rows["seeds"].to_numpy(zero_copy_only=False)
            ):
                seed[np.minimum(first + places, end)] = True
            at = slice_.starts[seed[slice_.anchor]]
            doc_ids = rows["doc_id"].to_numpy()[slice_.document[at]]
            hashes = hash_runs(slice_.words, window)[at]
            yield from _match_rows(
                hashes, doc_ids, slice_.places(at), lambda _, __, earliest: ~earliest
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            out = []
            for text, covered in zip(texts, rows["covered"].to_pylist()):
                out.append(_without(text, covered, window))
            kept, n_words, n_removed = zip(*out)
            missing = rows["text"].is_null().to_pylist()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows["doc_id"],
                    "text": pa.array([None if m else k for m, k in zip(missing, kept)], pa.string()),
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                }
            )

    same = Window.partitionBy("hash", F.col("settled").isNull())
    found = docs.where("doc_id is not null").mapInArrow(anchors, _MATCH_SCHEMA)
    seeds = _per_document(
        found.withColumn("n", F.count("*").over(same)).where("n > 1 or settled is not null"),
        "seeds",
    )
    # Null-safe keys keep documents without an id, and let both joins share one shuffle of texts.
    seeded = docs.join(seeds.withColumnRenamed("doc_id", "id"), F.expr("doc_id <=> id"))
    matched = seeded.select("doc_id", "text", "seeds").mapInArrow(windows, _MATCH_SCHEMA)
    repeated = _per_document(
        matched.withColumn("nth", F.rank().over(same.orderBy("doc_id", "place"))).where(
            "nth > 1 or settled is not null"
        ),
        "covered",
    )
    return (
        docs.join(repeated.withColumnRenamed("doc_id", "id"), F.expr("doc_id <=> id"), "left")
        .select("doc_id", "text", "covered")
        .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
    )


def _without(text: str, covered: list[int] | None, window: int) -> tuple[str, int, int]:
    """``text`` without the words of the windows that start at ``covered``, and both counts."""
    raw = text.encode()
    if not covered:
        return text, len(raw.split()), 0
    starts, _ = word_bounds(raw)
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    at = np.array(covered)
    at = np.unique(at[at < len(starts)])
    np.add.at(change, at, 1)
    np.add.at(change, np.minimum(at + window, len(starts)), -1)
    removed = np.cumsum(change[:-1]) > 0
    edges = np.append(starts, len(raw))
    turn = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]]).astype(np.int8)))
    pieces = [raw[: edges[0]]]
    pieces += [raw[edges[a] : edges[b]] for a, b in zip(turn[::2], turn[1::2])]
    return b"".join(pieces).decode(), len(starts), int(removed.sum())
