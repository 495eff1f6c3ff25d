"""How far the sources of a language differ in their vocabulary, and by which terms.

1. Texts are factored into chunks between white space. Most chunks repeat, so a task hands on one
   row per distinct chunk of a slice of text: its occurrences by source, and its documents.
2. Rows of equal chunks are merged, and every distinct chunk of the collection is split into terms
   once. The terms take over its occurrences and documents and are merged in the same way.
3. The result has one row per term with its occurrences in all sources, so sources are compared
   term by term within a task, without joining them in pairs.

A document may hold a term in several chunks (``word`` and ``word,``), so documents are listed, not
counted, but only as long as they are fewer than a term needs to be kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.llm.batches import text_slices
from laborpanel.llm.components import stored

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Bytes of text and rows that a task takes at once, and cells of its table of shares.
TEXT_AT_ONCE, ROWS_AT_ONCE, CELLS_AT_ONCE = 8_000_000, 200_000, 1_000_000
# A-Z become a-z; ASCII characters that aren't letters separate terms. Line feeds stay between chunks.
_SPLIT = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 or b == 10 else 32 for b in range(256)
)
_COUNT = np.dtype([("source", "<i4"), ("n", "<i8")])
# ``places`` lists documents as 64-bit numbers; NULL means there are enough. ``counts`` holds _COUNT.
_SCHEMA = "lang int, word string, places binary, counts binary"
_NAMES = ["lang", "word", "places", "counts"]


def _packed(values: np.ndarray, owner: np.ndarray, owners: int, missing: np.ndarray | None = None) -> pa.Array:
    """One binary value per owner with its ``values``, which are sorted by owner."""
    ends = np.searchsorted(owner, np.arange(owners + 1)) * values.dtype.itemsize
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    packed = pa.Array.from_buffers(pa.binary(), owners, buffers)
    return packed if missing is None else pc.if_else(pa.array(~missing), packed, None)


def _unpacked(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column and the row of each."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    values = np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype)
    return values, np.repeat(np.arange(len(column)), lengths // np.dtype(dtype).itemsize)


def _merged(
    owners: int, full: np.ndarray, places: tuple, counts: tuple, least_documents: int
) -> tuple[pa.Array, pa.Array]:
    """``places`` and ``counts`` of each owner from those of its parts, given as (owner, value)."""
    owner, place = places
    order = np.lexsort((place, owner))
    owner, place = owner[order], place[order]
    fresh = np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1]))[: len(owner)]
    owner, place = owner[fresh], place[fresh]
    full = full | (np.bincount(owner, minlength=owners) >= least_documents)
    listed = ~full[owner]
    packed = _packed(place[listed], owner[listed], owners, full)
    owner, source, n = counts
    order = np.lexsort((source, owner))
    owner, source, n = owner[order], source[order], n[order]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (source[1:] != source[:-1]))[: len(owner)])
    out = np.empty(len(first), _COUNT)
    out["source"], out["n"] = source[first], np.add.reduceat(n, first) if len(first) else n
    return packed, _packed(out, owner[first], owners)


def count_chunks(docs: DataFrame, groups: dict[tuple[str, str], tuple[int, int]], least_documents: int) -> DataFrame:
    """One row per language and chunk of each slice of text; ``groups`` numbers languages and sources."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for rows, _ in text_slices(batches, chars=TEXT_AT_ONCE):
            named = zip(rows["lang"].to_pylist(), rows["source"].to_pylist())
            lang, source = np.array([groups[key] for key in named]).T
            words = pc.ascii_split_whitespace(rows["text"])
            document = pc.list_parent_indices(words).to_numpy()
            words = words.flatten()
            real = pc.greater(pc.binary_length(words), 0)
            document = document[real.to_numpy(zero_copy_only=False)]
            words = words.filter(real).dictionary_encode()
            found, n = np.unique(words.indices.to_numpy() * np.int64(len(rows)) + document, return_counts=True)
            word, document = np.divmod(found, len(rows))
            languages = int(lang.max()) + 1
            keys, owner = np.unique(word * languages + lang[document], return_inverse=True)
            places, counts = _merged(
                len(keys), np.zeros(len(keys), bool), (owner, row + document), (owner, source[document], n), least_documents
            )
            row += len(rows)
            columns = [pa.array(keys % languages, pa.int32()), words.dictionary.take(pa.array(keys // languages)), places, counts]
            yield pa.RecordBatch.from_arrays(columns, names=_NAMES)

    return docs.select("lang", "source", "text").mapInArrow(counted, _SCHEMA)


def merge_words(rows: DataFrame, least_documents: int, split: bool) -> DataFrame:
    """Rows of equal ``lang`` and ``word`` made one; with ``split``, handed on as the word's terms."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                done = together(held)
                yield handed_on(done[:-1])
                held = [done[-1:]]  # more of the last word may follow
        if held:
            yield handed_on(together(held))

    def together(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(held)
        word, lang = batch["word"].dictionary_encode(), batch["lang"].to_numpy()
        code = word.indices.to_numpy()
        fresh = np.append(True, (code[1:] != code[:-1]) | (lang[1:] != lang[:-1]))[: len(batch)]
        owner, first = np.cumsum(fresh) - 1, np.flatnonzero(fresh)
        full = np.bincount(owner[batch["places"].is_null().to_numpy(zero_copy_only=False)], minlength=len(first)) > 0
        place, at = _unpacked(batch["places"], np.dtype("<i8"))
        counts, by = _unpacked(batch["counts"], _COUNT)
        columns = _merged(len(first), full, (owner[at], place), (owner[by], counts["source"], counts["n"]), least_documents)
        return pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(first)) for c in _NAMES[:2]), *columns], names=_NAMES)

    def handed_on(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not split:
            return batch.filter(batch["places"].is_null())
        text = "\n".join(batch["word"].to_pylist()).encode().translate(_SPLIT).decode()
        terms = pc.ascii_split_whitespace(pa.array(text.split("\n"))) if len(batch) else pa.array([], pa.list_(pa.string()))
        batch = batch.take(pc.list_parent_indices(terms))
        batch = batch.set_column(1, "word", terms.flatten())
        return batch.filter(pc.greater(pc.binary_length(batch["word"]), 0))

    return rows.repartition("lang", "word").sortWithinPartitions("lang", "word").mapInArrow(merged, _SCHEMA)


def shares_of(counts: np.ndarray, totals: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(10^9 * (count + 2) / (total + 2 * terms))``, exact for totals up to 10^14."""
    whole = np.asarray(totals, np.int64) + 2 * terms
    sure, rest = np.divmod(np.asarray(counts, np.int64) + 2, whole)
    high, rest = np.divmod(rest * 32_000, whole)
    return 1 + 1_000_000_000 * sure + 31_250 * high + 31_250 * rest // whole


def _difference(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    gap = one - other
    return gap * gap // (one + other)


def _compared(terms: DataFrame, sources: dict[int, pd.DataFrame], top_terms: int) -> DataFrame:
    """``(lang, source, part, item, value)`` from rows of terms, sources by number.

    Each task adds up differences over its terms, and hands on the ``top_terms`` best terms of each
    source and all that equal the last of them.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch["lang"].to_numpy()
            for one in np.unique(lang).tolist():
                mine, totals = batch.filter(pa.array(lang == one)), sources[one]["total"].to_numpy()
                at_once = max(1, CELLS_AT_ONCE // len(totals))
                for begin in range(0, len(mine), at_once):
                    yield from compare(one, mine[begin : begin + at_once], totals)

    def compare(lang: int, rows: pa.RecordBatch, totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        entries, term = _unpacked(rows["counts"], _COUNT)
        counts = np.zeros((len(totals), len(rows)), np.int64)
        counts[entries["source"], term] = entries["n"]
        kept = int(sources[lang]["terms"].iloc[0])
        shares = shares_of(counts, totals[:, None], kept)
        usual = shares_of(counts.sum(axis=0), int(totals.sum()), kept)
        for source in range(len(totals)):
            apart = _difference(shares, shares[source]).sum(axis=1)
            others = np.flatnonzero(np.arange(len(totals)) != source)
            yield result(lang, source, "pair", pa.array(others).cast(pa.string()), apart[others])
            value = _difference(shares[source], usual)
            ahead = np.flatnonzero((counts[source] > 0) & (shares[source] > usual))
            if len(ahead) > top_terms:
                least = np.partition(value[ahead], -top_terms)[-top_terms]
                ahead = ahead[value[ahead] >= least]
            yield result(lang, source, "term", rows["word"].take(pa.array(ahead)), value[ahead])

    def result(lang: int, source: int, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array([x] * len(item), t) for x, t in ((lang, pa.int32()), (source, pa.int32()), (part, pa.string()))]
        return pa.RecordBatch.from_arrays([*columns, item, pa.array(value)], names=["lang", "source", "part", "item", "value"])

    return terms.mapInArrow(compared, "lang int, source int, part string, item string, value long")


def audit_sources(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Compare the sources of each language in ``docs`` (``text``, ``lang``, ``source``).

    Terms are runs of letters, any non-ASCII character counting as one, with A-Z taken as a-z. Each
    language keeps those in ``least_documents`` of its documents. A term's share in a source is its
    smoothed frequency in billionths.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every other source of the
    language and how far its shares differ over all terms. Part ``term`` has the ``top_terms`` terms
    that set the source off from its language. Both are ranked by value, equal ones by item.

    NULL texts, languages and sources count as empty strings, so none is left out; a source without
    terms takes part with a count of 0 for each. Every row is a document of its own, repeated
    rows included. Texts of any length are read whole. Other columns are ignored. The result has
    every pair of sources of a language, so their list is small against it and goes to every task.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    names = docs.select("lang", "source").distinct().toPandas().sort_values(["lang", "source"], ignore_index=True)
    lang = pd.factorize(names["lang"])[0]
    source = names.groupby("lang").cumcount()
    groups = dict(zip(zip(names["lang"], names["source"]), zip(lang.tolist(), source.tolist())))

    chunks = merge_words(count_chunks(docs, groups, least_documents), least_documents, split=True)
    terms = stored(merge_words(chunks, least_documents, split=False).drop("places"), "kept-terms")
    kept = dict(terms.groupBy("lang").count().toPandas().itertuples(index=False, name=None))
    counts = _totals(terms).toPandas().set_index(["lang", "source"])["total"]
    table = pd.DataFrame({"lang": lang, "source": source, "terms": [kept.get(x, 0) for x in lang]})
    table["total"] = counts.reindex(pd.MultiIndex.from_frame(table[["lang", "source"]]), fill_value=0).to_numpy()
    found = _compared(terms, dict(list(table.groupby("lang"))), top_terms)

    numbers = spark.createDataFrame(
        names.assign(lang_no=lang, source_no=source), "lang string, source string, lang_no int, source_no int"
    )
    pairs = numbers.join(numbers.selectExpr("lang_no", "source_no as item_no"), "lang_no").where("source_no <> item_no")
    found = (
        found.union(pairs.selectExpr("lang_no", "source_no", "'pair'", "string(item_no)", "0L"))
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .select(F.col("lang").alias("lang_no"), F.col("source").alias("source_no"), "part", "item", "value")
        .join(numbers, ["lang_no", "source_no"])
    )
    others = numbers.selectExpr("lang_no", "string(source_no) as item", "source as other")
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        found.join(others, ["lang_no", "item"], "left")
        .withColumn("item", F.when(F.col("part") == "pair", F.col("other")).otherwise(F.col("item")))
        .select("lang", "source", "part", "item", "value", F.row_number().over(ranked).alias("rank"))
        .where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
    )


def _totals(terms: DataFrame) -> DataFrame:
    """``(lang, source, total)``: occurrences of all terms."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, row = _unpacked(batch["counts"], _COUNT)
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(row)), pa.array(entries["source"]), pa.array(entries["n"])],
                names=["lang", "source", "n"],
            )

    found = terms.mapInArrow(totals, "lang int, source int, n long")
    return found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
