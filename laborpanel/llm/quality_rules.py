"""Keeping documents that read like trusted text: base rules, then a likelihood ratio.

Words and pairs of words are hashed into a fixed number of buckets. Their counts in trusted
documents and in the whole collection give two multinomials; a document's score is the mean log
ratio of the two over its n-grams, so its length doesn't matter. Every document is judged, and
equal texts get equal verdicts. All of it is DataFrame functions; the only table that is sent
to every task has one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from laborpanel.llm.components import stored

BUCKETS = 1 << 16
# Mean log ratio below which a document is dropped. Trusted text lies around and above 0.
LEAST_RATIO = -0.1
PRIOR = 20.0
# Bitmaps of trusted ids that are sent to every task, 32 MB in all.
MOST_BITMAPS = 8_192
SYMBOLS = "[#*$%&|<>]"


def words_of(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def count_repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words which the text holds twice or more."""

    def runs(words: Column) -> Column:
        return F.slice(
            F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
            1,
            F.greatest(F.size(words) - 2, F.lit(0)),
        )

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(run: Column) -> Column:
            again = F.filter(
                run,
                lambda x, k: x["h"].eqNullSafe(F.get(run, k - 1)["h"])
                | x["h"].eqNullSafe(F.get(run, k + 1)["h"]),
            )
            return F.size(
                F.array_distinct(
                    F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
                )
            )

        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _bound(placed, twice)).otherwise(0)

    return _bound(_bound(words, runs), covered)


def buckets_of(words: Column, buckets: int) -> Column:
    """The bucket of every word and of every pair of neighbours."""

    def hashed(words: Column) -> Column:
        single = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)))
        pair = F.transform(
            F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
            lambda w, i: F.pmod(F.xxhash64(F.get(words, i), w), F.lit(buckets)),
        )
        return F.concat(single, pair)

    return _bound(words, hashed)


def mark_trusted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with ``good``: 1 where ``trusted`` lists the ``doc_id``, else NULL.

    The ids go to every task as bitmaps, 4 KB for up to 32,768 neighbouring ids, so no text is
    shuffled to mark it. Only ids that aren't whole numbers, or that take more than ``MOST_BITMAPS``,
    are joined by shuffling, with the same result.
    """
    ids = trusted.select("doc_id").distinct()
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        place = F.col("doc_id").cast("long")
        bitmaps = stored(
            ids.where("doc_id is not null")
            .groupBy(F.bitmap_bucket_number(place).alias("id_range"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("ids")),
            "trusted-ids",
        )
        if bitmaps.count() <= MOST_BITMAPS:
            bit = F.bitmap_bit_position(place)
            byte = F.conv(F.hex(F.substring("ids", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
            listed = F.call_function("getbit", byte.cast("int"), (bit % 8).cast("int")) == 1
            return (
                docs.withColumn("id_range", F.bitmap_bucket_number(place))
                .join(F.broadcast(bitmaps), "id_range", "left")
                .withColumn("good", F.when(listed, 1))
                .drop("id_range", "ids")
            )
    return docs.join(ids.withColumn("good", F.lit(1)), "doc_id", "left")


def bucket_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """Log ratio of trusted to raw frequency per bucket (``bucket``, ``ratio``).

    ``trusted`` lists ids (``doc_id``) of trusted documents. Every bucket starts with ``PRIOR``
    n-grams in which trusted text has its average share, so rare n-grams say little.
    """
    marked = mark_trusted(docs, trusted)
    counts = stored(
        marked.select(F.explode(buckets_of(words_of(F.col("text")), buckets)).alias("bucket"), "good")
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("good").alias("good")),
        "bucket-counts",
    )
    total = counts.agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).first()
    share = max(total["good"] or 0, 1) / max(total["raw"] or 0, 1)
    return counts.select(
        "bucket",
        F.log((F.col("good") / share + PRIOR) / (F.col("raw") + PRIOR)).alias("ratio"),
    )


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = BUCKETS,
    least_ratio: float = LEAST_RATIO,
) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, ratio``. A document fails the base rules with fewer than 50 words, or when more than half
    of them lie in repeated runs of three; others are kept from a mean log ratio of
    ``least_ratio`` on. NULL texts have no words, fail and have no ratio. Repeated rows get equal
    verdicts. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    ratios = bucket_ratios(docs.select("doc_id", "text"), trusted, buckets)
    lines = F.filter(F.split(text, "\\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    judged = (
        docs.select("doc_id", "text", words_of(F.col("text")).alias("words"))
        .select(
            F.struct(
                "doc_id",
                F.size("words").cast("long").alias("n_words"),
                F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                count_repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("facts"),
            "words",
        )
        .select("facts", F.explode_outer(buckets_of(F.col("words"), buckets)).alias("bucket"))
        .join(F.broadcast(ratios), "bucket", "left")
        .groupBy("facts")
        .agg(F.avg("ratio").alias("ratio"))
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        judged.select("facts.*", "ratio").drop("row")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.coalesce("ratio", F.lit(0.0)) >= least_ratio))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "ratio",
        )
    )
