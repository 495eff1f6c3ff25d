"""Joining documents whose sets of word shingles are similar, and naming their components.

1. Documents with equal shingle sets form a class; one of them stands for it.
2. Classes meet in bands, groups that agree in a few minimum hashes. There a signature tree over
   fixed-size bitmaps links those that may be similar. It keeps every true link, so all links lie
   within the resulting clusters.
3. Each cluster's whole shingle sets are brought together once, and a signature tree with exact
   overlaps finds the links.

Large clusters are split into blocks. A hub, a bounded number of members, goes to every block and
is compared with all others. One member of the largest component then stands for the cluster's main
component. Members that are neither in a hub nor linked to it form the next hubs, twice as many each
time, until none is left. So only members of the main component may stay uncompared with each
other, and no task holds a whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.llm.batches import text_slices
from laborpanel.llm.components import connected_components, stored
from laborpanel.llm.hashed_words import hash_runs, hash_words, mix
from laborpanel.llm.signature_tree import SignatureTree, bitmap

# A pair at 80 % agrees in one band with a chance of 0.8^3, so all 30 miss it with one of 4e-10.
BANDS, ROWS_PER_BAND = 30, 3
BITMAP_BITS = 1024
# Members compared in one task; more form several blocks, or, in a band, one cluster outright.
BLOCK = 2_000
PROFILE_SCHEMA = "doc_id long, n_shingles long, set_key binary, bands array<long>, bitmap binary"


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words, A-Z taken as a-z.

    A text of fewer words has its whole sequence as one shingle; a text without words has none.
    """
    words, first = hash_words([t.encode().lower() for t in texts])
    runs = hash_runs(words, width)
    sets = []
    for start, end in zip(first.tolist(), first[1:].tolist()):
        if end - start >= width:
            sets.append(np.unique(runs[start : end - width + 1]))
        else:
            sets.append(mix(hash_runs(words[start:end], max(end - start, 1)) + np.uint64(end - start)))
    return sets


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    seeds = np.random.default_rng(5)
    factors = seeds.integers(1, 1 << 63, BANDS * ROWS_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, chars=1_000_000):
            sets = shingle_sets(texts, width)
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            joined = np.concatenate(sets)
            starts = np.append(0, np.cumsum(sizes[filled])[:-1]).astype(np.int64)
            bands = np.zeros((len(texts), BANDS), dtype=np.uint64)
            keys = np.zeros((len(texts), 2), dtype=np.uint64)
            if len(filled):
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat(joined * factor, starts)
                    bands[filled, k // ROWS_PER_BAND] = mix(bands[filled, k // ROWS_PER_BAND] ^ least)
                keys[filled, 0] = np.add.reduceat(joined, starts)
                keys[filled, 1] = np.add.reduceat(mix(joined), starts)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows["doc_id"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_key": pa.array([k.tobytes() for k in keys], pa.binary()),
                    "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    "bitmap": pa.array([bitmap(s, BITMAP_BITS).tobytes() for s in sets], pa.binary()),
                }
            )

    return docs.mapInArrow(profile, PROFILE_SCHEMA)


def _band_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between classes that may be similar, found in the bands they share."""
    banded = stored(
        classes.select("doc_id", F.posexplode("bands").alias("band", "least")).select(
            F.xxhash64("band", "least").alias("band"), "doc_id"
        ),
        "bands",
    )
    groups = banded.groupBy("band").agg(F.count("*").alias("size"), F.min("doc_id").alias("head"))
    shared = stored(banded.join(groups.where("size > 1"), "band"), "shared-bands")
    crowded = shared.where(F.col("size") > BLOCK).select(
        F.col("head").alias("a"), F.col("doc_id").alias("b")
    )

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = rest["band"].to_numpy() == rest["band"].iloc[-1]
            yield _linked(rest[~last], percent)
            rest = rest[last]
        if rest is not None:
            yield _linked(rest, percent)

    compared = (
        shared.where(F.col("size") <= BLOCK)
        .join(classes.select("doc_id", "n_shingles", "bitmap"), "doc_id")
        .select("band", "doc_id", "n_shingles", "bitmap")
        .repartition("band")
        .sortWithinPartitions("band", "doc_id")
        .mapInPandas(links, "a long, b long")
    )
    return crowded.union(compared).distinct()


def _linked(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Possible links within each band of ``rows``, which are sorted by band."""
    found = []
    if len(rows):
        bands, ids = rows["band"].to_numpy(), rows["doc_id"].to_numpy()
        sizes = rows["n_shingles"].to_numpy()
        maps = np.frombuffer(b"".join(rows["bitmap"]), np.uint64).reshape(len(rows), -1)
        edges = np.flatnonzero(np.append(True, bands[1:] != bands[:-1])).tolist() + [len(rows)]
        for a, b in zip(edges, edges[1:]):
            tree = SignatureTree(sizes[a:b], maps[a:b], percent)
            found += [(ids[a + i], ids[a + j]) for i, j in tree.spanning_links()]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _exact_links(members: DataFrame, percent: int) -> DataFrame:
    """Links between members (``cluster, doc_id, shingles``) of the same cluster."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id")
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        bits = 1 << max(10, int(2 * np.median(sizes)).bit_length())
        maps = np.stack([bitmap(s, bits) for s in sets])

        def overlap(i: int, j: int) -> int:
            one, other = sorted((sets[i], sets[j]), key=len)
            at = np.minimum(np.searchsorted(other, one), len(other) - 1)
            return int((other[at] == one).sum())

        ids = rows["doc_id"].to_numpy()
        links = SignatureTree(sizes, maps, percent, overlap).spanning_links()
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = members.join(blocks, "cluster")
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    waiting = placed.select("cluster", "doc_id", "blocks").distinct()
    found = main = None
    hubs = 1
    while True:
        by_id = Window.partitionBy("cluster").orderBy("doc_id")
        hub = waiting.where("blocks > 1").withColumn("nth", F.row_number().over(by_id))
        hub = stored(
            hub.where(F.col("nth") <= BLOCK * hubs)
            .select("cluster", "doc_id", F.floor((F.col("nth") - 1) / BLOCK).alias("hub")),
            "hub",
        )
        everywhere = placed.join(hub, ["cluster", "doc_id"]).withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        )
        met = hub.select("cluster", "hub").distinct()
        dealt = placed.join(met, "cluster", "left" if found is None else "inner").withColumn("block", own)
        links = (
            dealt.unionByName(everywhere)
            .groupBy("cluster", "block", "hub")
            .applyInPandas(lambda rows: compare(rows), "a long, b long")
        )
        links = stored(links if found is None else links.union(found), "exact-links")
        if hub.isEmpty():
            return links
        found = links
        components = connected_components(found)
        named = (
            waiting.join(hub, ["cluster", "doc_id"], "left_anti")
            .where("blocks > 1")
            .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id"))
        )
        if main is None:
            # Only members linked to this one may stay uncompared with each other, so it never changes.
            main = stored(
                named.groupBy("cluster", "component").count().groupBy("cluster")
                .agg(F.max_by("component", F.struct("count", "component")).alias("main")),
                "main-members",
            )
        now = main.join(components.withColumnRenamed("node", "main"), "main", "left").select(
            "cluster", F.coalesce("component", "main").alias("now")
        )
        waiting = stored(
            named.join(now, "cluster").where("component <> now").select("cluster", "doc_id", "blocks"),
            "unsettled",
        )
        if waiting.isEmpty():
            return found
        hubs *= 2


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their distinct shingles of ``width`` words overlap in at least
    ``percent`` per cent of their union. ``component_id`` is the smallest ``doc_id`` that links
    reach, the document's own included. A text without words, or NULL, is linked with nothing.
    Rows that share a ``doc_id`` are one node. A NULL ``doc_id`` joins the component of documents
    with the same shingles, else its ``component_id`` is NULL. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = stored(_profiles(docs, width), "shingle-profiles")
    sets = profiles.where("n_shingles > 0 and doc_id is not null")
    heads = sets.groupBy("set_key").agg(F.min("doc_id").alias("head"))
    classes = sets.join(heads, "set_key").where("doc_id = head").drop("head")
    classes = stored(classes.dropDuplicates(["doc_id", "set_key"]), "shingle-classes")
    clusters = stored(connected_components(_band_links(classes, percent)), "clusters")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, chars=1_000_000):
            packed = [s.tobytes() for s in shingle_sets(texts, width)]
            yield pa.RecordBatch.from_arrays(
                [rows["cluster"], rows["doc_id"], pa.array(packed, pa.binary())],
                names=["cluster", "doc_id", "shingles"],
            )

    members = stored(
        docs.join(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
        .select("cluster", "doc_id", "text")
        .mapInArrow(whole_sets, "cluster long, doc_id long, shingles binary"),
        "cluster-members",
    )
    linked = connected_components(_exact_links(members, percent))
    named = heads.join(linked.withColumnRenamed("node", "head"), "head", "left").select(
        "set_key", F.coalesce("component", "head").alias("component_id")
    )
    return profiles.join(named, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
