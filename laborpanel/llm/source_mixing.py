"""Mixing sources to target weights, with a limit on how often a source is repeated.

Capped water-filling: sources share the wanted total by weight; a source whose share is above its
cap, ``max_epochs`` times its size, stays at the cap, and what it leaves is shared by weight among
the others until none is above. The level at which that ends follows from one pass over the
sources in order of cap per weight. A source is then taken in whole repetitions, and a last
fractional one holds the documents whose seeded hash is low enough, plus a share of the words of
the few documents on the boundary, so each source meets its target to within rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.llm.components import stored

# Documents of a source are dealt over so many hash slots; one slot is taken in part.
SLOTS = 4_096


def count_words(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``weight``, ``source_size``), one row per source.

    Targets add up to ``share`` times all sizes, or to all caps when that is less.
    """
    everything = Window.partitionBy()
    by_cap = everything.orderBy("cap_per_weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("full", F.coalesce(F.sum("cap").over(by_cap), F.lit(0.0)))
        .withColumn(
            "open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0))
        )
        # The level if this source and all with a higher cap per weight are below their caps.
        .withColumn("level", (F.col("wanted") - F.col("full")) / F.col("open"))
        .withColumn(
            "level",
            F.min(F.when(F.col("level") <= F.col("cap_per_weight"), F.struct("cap_per_weight", "level")))
            .over(everything)["level"],
        )
    )
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return filled.select("source", "weight", "source_size", target.alias("target"))


def weigh_in_turn(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources of ``sizes`` the ``weights`` in turn, in code-point order, NULL last."""
    turn = F.row_number().over(Window.partitionBy().orderBy(F.asc_nulls_last("source"))) - 1
    given = F.array(*map(F.lit, weights))
    return sizes.withColumn("weight", F.get(given, F.pmod(turn, F.lit(len(weights)))))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """What the mix takes of each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id, size`` (words), ``source_size, target`` (of its source), ``taken`` (words,
    repeats counted), ``whole`` (full repetitions) and ``part`` (leading words of one more).
    NULL sources form one source; a NULL text has size 0 and is taken 0 times. Repeated rows are
    sized and taken each on their own, and equal ``doc_id`` values share their luck. A source
    without words has target 0. The same seed gives the same mix. Other columns are ignored.
    """
    sized = stored(
        docs.select(
            F.col("doc_id"),
            "source",
            count_words(F.col("text")).alias("size"),
            F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLOTS)).alias("slot"),
        ),
        "document-sizes",
    )
    slots = stored(sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "slots")
    totals = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    targets = fill_targets(weigh_in_turn(totals, weights), share, max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    before = F.sum("slot_size").over(
        Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    )
    # The last repetition takes a slot whole, in part or not at all; one row per source and slot.
    plan = (
        slots.withColumn("before", F.coalesce(before, F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.expr("source <=> of"))
        .withColumn("whole", F.floor(rate))
        .withColumn("left", (rate - F.col("whole")) * F.col("source_size") - F.col("before"))
        .select(
            F.col("source").alias("of"), F.col("slot").alias("at"), "source_size", "target", "whole",
            F.when(F.col("left") >= F.col("slot_size"), 1.0)
            .when(F.col("left") > 0, F.col("left") / F.col("slot_size"))
            .otherwise(0.0).alias("fraction"),
        )
    )
    part = F.round(F.col("fraction") * F.col("size")).cast("long")
    return sized.join(plan, F.expr("source <=> of and slot = at")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + part).alias("taken"), "whole", part.alias("part"),
    )
