"""Connected components of a large set of links, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpanel.storage import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps don't repeat its work."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``), the smallest node naming it.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest it knows. Links shrink to stars in a logarithmic number of
    turns, and minima are taken before the shuffle, so a node with very many links is no burden.
    Links to itself and with a NULL end are ignored.
    """
    edges = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(down, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(down.withColumnRenamed("m", "b").union(smaller).distinct(), "links")
