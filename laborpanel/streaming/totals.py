"""State-by-year totals kept up to date while raw rows stream in, revisions replacing old loads.

Two kinds of state are involved:

* Per area-year, the current (winning) row. Spark's streaming aggregation keeps it in the
  checkpointed state store: ``min`` over a struct that orders rows exactly like the batch rule
  (latest ``loaded_at``, then highest ``period``, then the remaining columns, NULLs first). In
  update mode each micro-batch emits the keys whose winner may have changed. There is one entry for
  every area-year ever seen, so the state is kept in RocksDB, on the executors' disks, not in their heap.
* Per state and year, the totals. ``foreachBatch`` turns every changed key into a retraction of
  the previous winner's contribution and an insertion of the new one, summed per
  ``(state, year)`` into a small delta table, partitioned by batch id. A replayed micro-batch
  rewrites its own partitions and reads only winners up to its own batch, so replays are
  idempotent and a restart never counts a row twice.

After each micro-batch, the new totals of every state and year that it changed are added to the
totals table (``<store>/totals``), the sum of all deltas so far. The latest row of each state and year
is current; earlier ones show how it developed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from laborpanel.functions.text import pad_state_code
from laborpanel.operators.current import KEY, TIE_BREAK
from laborpanel.operators.lookup import state_names_by_code
from laborpanel.operators.rollups import recomputed_rate
from laborpanel.schemas import RAW_SCHEMA

COUNTS = ["labor_force", "employed", "unemployed"]

_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}

WINNERS_SCHEMA = StructType(
    [
        StructField("LAUS_code", StringType()),
        StructField("year", IntegerType()),
        StructField("s", StringType()),
        StructField("is_town", IntegerType()),
        *[StructField(c, LongType()) for c in COUNTS],
        StructField("batch", LongType()),
    ]
)
DELTAS_SCHEMA = StructType(
    [
        StructField("s", StringType()),
        StructField("year", IntegerType()),
        StructField("d_areas", LongType()),
        *[StructField(f"d_{c}", LongType()) for c in COUNTS],
        *[StructField(f"n_{c}", LongType()) for c in COUNTS],
        StructField("batch", LongType()),
    ]
)

_SUMS = ["d_areas", *[f"d_{c}" for c in COUNTS], *[f"n_{c}" for c in COUNTS]]


def winner_order():
    """A struct whose minimum is the current row of a key (see ``operators.current``)."""
    return F.struct(
        F.col("loaded_at").isNull().alias("no_load_time"),
        (-F.unix_micros("loaded_at")).alias("neg_loaded_at"),
        F.col("period").isNull().alias("no_period"),
        (-F.col("period")).alias("neg_period"),
        *[F.col(c) for c in TIE_BREAK],
    )


def _contributions(df: DataFrame, sign: int) -> DataFrame:
    """Signed per-(state, year) contributions of winners; only towns count toward state totals."""
    out = df.filter(F.col("is_town") == 1).select(
        "s",
        "year",
        F.lit(sign).cast("bigint").alias("d_areas"),
        *[(F.lit(sign) * F.coalesce(F.col(c), F.lit(0))).alias(f"d_{c}") for c in COUNTS],
        *[(F.lit(sign) * F.col(c).isNotNull().cast("bigint")).alias(f"n_{c}") for c in COUNTS],
    )
    return out


def _apply_changes(spark: SparkSession, store: str):
    winners_path, deltas_path = f"{store}/winners", f"{store}/deltas"

    def _write(df: DataFrame, path: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(path)
        )

    def apply(changed: DataFrame, batch_id: int) -> None:
        # the micro-batch is read once: its winners are written first, and everything else is
        # computed from that written partition, so the stateful aggregation never runs twice
        _write(
            changed.select(
                *KEY,
                pad_state_code(F.col("w.state_fips")).alias("s"),
                F.col("LAUS_code").startswith("CT").cast("int").alias("is_town"),
                *[F.col(f"w.{c}").alias(c) for c in COUNTS],
                F.lit(batch_id).cast("bigint").alias("batch"),
            ),
            winners_path,
        )
        winners = spark.read.schema(WINNERS_SCHEMA).parquet(winners_path)
        changed_keys = winners.filter(F.col("batch") == batch_id).select(*KEY)
        # per changed key, its winners up to this batch, newest first: the first is this batch's
        # winner and the second the one it replaces (absent for a key seen for the first time)
        latest = Window.partitionBy(*KEY).orderBy(F.col("batch").desc())
        ranked = (
            winners.filter(F.col("batch") <= batch_id)
            .join(changed_keys, KEY, "left_semi")
            .withColumn("_rn", F.row_number().over(latest))
            .filter(F.col("_rn") <= 2)
        )
        new = ranked.filter(F.col("_rn") == 1).drop("_rn")
        previous = ranked.filter(F.col("_rn") == 2).drop("_rn")
        deltas = (
            _contributions(new, 1)
            .unionByName(_contributions(previous, -1))
            .groupBy("s", "year")
            .agg(*[F.sum(c).alias(c) for c in _SUMS])
            .withColumn("batch", F.lit(batch_id).cast("bigint"))
        )
        _write(deltas, deltas_path)
        sums = spark.read.schema(DELTAS_SCHEMA).parquet(deltas_path).filter(F.col("batch") <= batch_id)
        updated = sums.groupBy("s", "year").agg(*[F.sum(c).alias(c) for c in _SUMS], F.max("batch").alias("batch"))
        _write(updated.filter(F.col("batch") == batch_id), f"{store}/totals")

    return apply


def prepare_store(spark: SparkSession, store: str) -> None:
    """Creates the empty winner and delta tables of a new store (no-op on existing folders)."""
    for schema, name in ((WINNERS_SCHEMA, "winners"), (DELTAS_SCHEMA, "deltas"), (DELTAS_SCHEMA, "totals")):
        (
            spark.createDataFrame([], schema)
            .write.mode("append")
            .partitionBy("batch")
            .parquet(f"{store}/{name}")
        )


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for a query that is started within; those of the caller return afterwards."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_state_totals(
    spark: SparkSession,
    arrivals: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts maintaining state-by-year totals from raw rows landing in ``arrivals``."""
    prepare_store(spark, store)
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    winners = (
        reader.parquet(arrivals)
        .filter(F.col("year").isNotNull())
        .groupBy(*KEY)
        .agg(F.min(winner_order()).alias("w"))
    )
    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(_apply_changes(spark, store))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds"
    )
    with _settings(spark, STATE_SETTINGS):  # a query keeps the settings it was started with
        return writer.start()


def state_totals(spark: SparkSession, store: str, states: DataFrame) -> DataFrame:
    """Current totals per state and year from the totals table, with names and the rate."""
    updates = spark.read.schema(DELTAS_SCHEMA).parquet(f"{store}/totals")
    latest = updates.groupBy("s", "year").agg(F.max_by(F.struct(*_SUMS), "batch").alias("t"))
    sums = latest.select(
        "s",
        "year",
        F.col("t.d_areas").alias("areas"),
        *[F.col(f"t.d_{c}").alias(f"_{c}") for c in COUNTS],
        *[F.col(f"t.n_{c}").alias(f"_n_{c}") for c in COUNTS],
    )
    # a sum over rows that are all NULL is NULL, as in the batch totals
    totals = sums.filter(F.col("areas") > 0).select(
        "s",
        "year",
        "areas",
        *[F.when(F.col(f"_n_{c}") > 0, F.col(f"_{c}")).alias(c) for c in COUNTS],
    )
    names = state_names_by_code(states)
    return totals.join(names, totals["s"] == names["_code"], "left").select(
        F.col("s").alias("state_fips"),
        "year",
        "state_name",
        "areas",
        *COUNTS,
        recomputed_rate().alias("unemployment_rate"),
    )
