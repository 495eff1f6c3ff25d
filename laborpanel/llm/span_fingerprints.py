"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first i characters, for every i, is one array per text. The hash of any span
follows from two of its entries, so spans are compared without reading them, and the longest
common extension of two places is found by binary search. A fingerprint holds the text's length,
the hash of the whole text and the smallest mixed hashes of its short spans; the likeness of two
fingerprints estimates the share of short spans that their texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpanel.llm.batches import text_slices
from laborpanel.storage import new_run_folder

# Two primes below 2^31: products of two remainders fit 64 bits, and both together give 62 bits.
MODULI = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 998_244_353)
SPAN = 16  # characters of a short span
SKETCH = 64  # span hashes that a fingerprint keeps
RESULT_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
    " edited_fingerprint string, near_edited double, near_next double, shared_opening long"
)
ROW_SCHEMA = RESULT_SCHEMA + ", part int, edge string, text string"

_powers: list[np.ndarray] = [np.ones(1, np.uint64) for _ in MODULI]


def _power_table(k: int, size: int) -> np.ndarray:
    """Powers of base ``k`` up to ``size``, grown by doubling and kept."""
    table, modulus = _powers[k], np.uint64(MODULI[k])
    while len(table) < size:
        step = table[-1] * np.uint64(BASES[k]) % modulus
        table = np.concatenate([table, table * step % modulus])
    _powers[k] = table
    return table[:size]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)


class PrefixHashes:
    """Hashes of all prefixes of one text, the characters weighed by rising powers of the base."""

    def __init__(self, points: np.ndarray):
        self.size = len(points)
        self._sums = []
        for k, modulus in enumerate(MODULI):
            terms = (points + np.uint64(1)) * _power_table(k, self.size) % np.uint64(modulus)
            sums = np.zeros(self.size + 1, dtype=np.uint64)
            np.cumsum(terms, out=sums[1:])
            self._sums.append(sums % np.uint64(modulus))

    def span(self, start: int, length: int, scale: int) -> tuple[int, ...]:
        """Hash of a span, moved to where a span starting at ``scale`` would stand."""
        out = []
        for k, modulus in enumerate(MODULI):
            sums = self._sums[k]
            raw = (int(sums[start + length]) + modulus - int(sums[start])) % modulus
            out.append(raw * int(_power_table(k, scale - start + 1)[-1]) % modulus)
        return tuple(out)

    def spans(self, length: int) -> np.ndarray:
        """62-bit hashes of all spans of ``length`` characters, equal wherever the span stands."""
        count = self.size - length + 1
        if count <= 0:
            return np.empty(0, dtype=np.uint64)
        parts = []
        for k, modulus in enumerate(MODULI):
            sums, modulus = self._sums[k], np.uint64(modulus)
            raw = (sums[length:] + modulus - sums[:count]) % modulus
            # The inverse power takes the span back to place 0, whatever the text's length.
            parts.append(raw * _inverse_table(k, count) % modulus)
        return parts[0] << np.uint64(31) | parts[1]


_inverses: list[np.ndarray] = [np.ones(1, np.uint64) for _ in MODULI]


def _inverse_table(k: int, size: int) -> np.ndarray:
    table, modulus = _inverses[k], np.uint64(MODULI[k])
    while len(table) < size:
        step = table[-1] * np.uint64(pow(BASES[k], -1, MODULI[k])) % modulus
        table = np.concatenate([table, table * step % modulus])
    _inverses[k] = table
    return table[:size]


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """Characters that agree from place ``i`` of one text and place ``j`` of another on."""
    low, high, scale = 0, min(a.size - i, b.size - j), max(i, j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, middle, scale) == b.span(j, middle, scale):
            low = middle
        else:
            high = middle - 1
    return low


def fingerprint(hashes: PrefixHashes) -> str:
    """Length, whole-text hash and the ``SKETCH`` smallest mixed hashes of short spans, in hex.

    A text shorter than a span counts as one span; an empty text has none.
    """
    whole = hashes.span(0, hashes.size, 0)
    spans = hashes.spans(min(SPAN, hashes.size)) if hashes.size else np.empty(0, np.uint64)
    mixed = spans * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    keep = SKETCH
    while True:  # repeated spans can fill the smallest places
        smallest = np.unique(np.partition(mixed, keep)[:keep] if len(mixed) > keep else mixed)
        if len(smallest) >= SKETCH or keep >= len(mixed):
            break
        keep *= 4
    short = (smallest[:SKETCH] >> np.uint64(32)).tolist()
    return f"{hashes.size:x}.{whole[0]:08x}{whole[1]:08x}." + "".join(f"{x:08x}" for x in short)


def likeness(one: str, other: str) -> float:
    """Estimated share of short spans in common, 0 to 1; equal fingerprints give 1."""
    if one == other:
        return 1.0
    a, b = (
        {text[i : i + 8] for i in range(0, len(text), 8)}
        for text in (one.rpartition(".")[2], other.rpartition(".")[2])
    )
    if not a or not b:
        return 0.0
    seen = sorted(a | b)[:SKETCH]
    return sum(x in a and x in b for x in seen) / len(seen)


def edit_with(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(doc_id, text: str, hashes: PrefixHashes, mark: str, following: tuple) -> dict:
    next_text, next_hashes, next_mark = following
    edited = edit_with(text, next_text)
    edited_mark = fingerprint(PrefixHashes(code_points(edited)))
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": mark,
        "edited_fingerprint": edited_mark,
        "near_edited": likeness(mark, edited_mark),
        "near_next": likeness(mark, next_mark),
        "shared_opening": common_extension(hashes, 0, next_hashes, 0),
    }


def _marked(text: str) -> tuple[str, PrefixHashes, str]:
    hashes = PrefixHashes(code_points(text))
    return text, hashes, fingerprint(hashes)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edit with the following document, and compare them.

    Documents follow each other by descending ``doc_id``, the first after the last; rows with a
    NULL ``doc_id`` come last, rows that repeat an id in any order. The edit replaces the last
    half of a text by as many characters of the following one. ``near_edited`` and ``near_next``
    are likenesses to the edited and the following text, ``shared_opening`` the characters that a
    text and the following one begin with alike. NULL texts count as empty, and a single
    document follows itself. Other columns are ignored; an empty table gives no rows.

    Texts are sorted into ranges and compared within them. The two edges of each range are kept
    aside with their texts, and joined afterwards: two rows for each task.
    """
    import pandas as pd

    names = [c.split()[0] for c in ROW_SCHEMA.split(", ")]

    def within_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), None
        schema = _arrow_schema()
        for rows, texts in text_slices(batches):
            out = []
            for doc_id, text in zip(rows["doc_id"].to_pylist(), texts):
                now = _marked(text)
                if before is None:
                    out.append({"doc_id": doc_id, "part": part, "edge": "first", "text": text})
                else:
                    out.append(_compare(before[0], *before[1], now))
                before = (doc_id, now)
            yield pa.RecordBatch.from_pylist([dict.fromkeys(names) | x for x in out], schema)
        if before is not None:
            last = {"doc_id": before[0], "part": part, "edge": "last", "text": before[1][0]}
            yield pa.RecordBatch.from_pylist([dict.fromkeys(names) | last], schema)

    def across_ranges(rows: pd.DataFrame) -> Iterator[dict]:
        for doc_id, text, following in zip(rows["doc_id"], rows["text"], rows["following"]):
            yield _compare(None if pd.isna(doc_id) else int(doc_id), *_marked(text), _marked(following))

    def edges_compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            result = pd.DataFrame(list(across_ranges(frame)), columns=names[:8])
            yield result.astype({"doc_id": "Int64"})

    spark = docs.sparkSession
    stored = new_run_folder(spark, "fingerprints")
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(F.desc("doc_id"))
        .sortWithinPartitions(F.desc("doc_id"))
        .mapInArrow(within_range, ROW_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(stored)
    )
    rows = spark.read.schema(ROW_SCHEMA).parquet(stored)
    edges = rows.where("edge is not null")
    parts = sorted(r["part"] for r in edges.where("edge = 'first'").select("part").collect())
    after = spark.createDataFrame(
        list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int"
    )
    seams = (
        edges.where("edge = 'last'")
        .select("doc_id", "text", "part")
        .join(F.broadcast(after), "part")
        .join(
            edges.where("edge = 'first'").select(
                F.col("part").alias("next_part"), F.col("text").alias("following")
            ),
            "next_part",
        )
        .select("doc_id", "text", "following")
        .mapInPandas(edges_compared, RESULT_SCHEMA)
    )
    return rows.where("edge is null").select(*names[:8]).unionByName(seams)


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in ROW_SCHEMA.split(", "))])
