"""Removing from the raw zone what earlier loads of a repeatedly loaded workbook left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborpanel.operators.lookup import bounded_broadcast
from laborpanel.plans.refresh import rewrite_periods, seed_raw_zone, zone_schema
from laborpanel.schemas import RAW_COLUMNS
from laborpanel.sources.tables import read_table
from laborpanel.storage import new_run_folder

LOAD_KEY = ["period", "loaded_at"]
# Loads are broadcast up to this many; more are joined by shuffling.
LOADS_MAX_ROWS = 100_000


def superseded_loads(load_runs: DataFrame) -> DataFrame:
    """``(period, loaded_at)`` of successful loads whose workbooks have all been loaded again later.

    A workbook's last load finished last; ties go to the higher attempt, then the higher run id.
    Loads of several workbooks may share a period and time. Their rows can't be told apart, so they
    stay as long as one of them is a last load.
    """
    order = F.struct("finished_at", "attempt", "run_id")
    loads = load_runs.where("status = 'success' and finished_at is not null")
    is_last = order == F.max(order).over(Window.partitionBy("file"))
    return (
        loads.select("period", F.col("finished_at").alias("loaded_at"), is_last.alias("is_last"))
        .groupBy(*LOAD_KEY)
        .agg(F.max("is_last").alias("is_last"))
        .where("not is_last")
        .select(*LOAD_KEY)
    )


def remove_superseded_loads(raw_zone: str, load_runs: DataFrame, folder: str) -> DataFrame:
    """Removes the rows of superseded loads from the raw zone; returns the whole zone.

    Rows that belong to no load stay. Only periods that lose rows are rewritten; they are written
    to ``folder`` first, so a removal that stops halfway is repeated without loss. Running it
    again removes nothing more.
    """
    spark = load_runs.sparkSession
    schema = zone_schema(spark, raw_zone)
    zone = spark.read.schema(schema).parquet(raw_zone).select(*RAW_COLUMNS)
    gone = bounded_broadcast(superseded_loads(load_runs), LOADS_MAX_ROWS)
    touched = zone.select(*LOAD_KEY).join(gone, LOAD_KEY, "left_semi").select("period").distinct()
    periods = {row["period"] for row in touched.collect()}  # one row per year
    if periods:
        kept = zone.where(F.col("period").isin(*periods)).join(gone, LOAD_KEY, "left_anti")
        rewrite_periods(kept.select(*RAW_COLUMNS), periods, raw_zone, folder)
    return spark.read.schema(schema).parquet(raw_zone).select(*RAW_COLUMNS)


def remove_superseded_loads_job(spark: SparkSession, tables: str) -> DataFrame:
    """Cleans a fresh raw zone made from the loaded rows."""
    folder = new_run_folder(spark, "cleaned")
    zone = seed_raw_zone(read_table(spark, tables, "raw_employment"), f"{folder}/raw")
    return remove_superseded_loads(zone, read_table(spark, tables, "load_runs"), folder)


# The same rule in SQL (DuckDB dialect), for tests.
REMOVE_SUPERSEDED_LOADS_SQL = """
WITH l AS (SELECT period, finished_at, row_number() OVER (
             PARTITION BY file ORDER BY finished_at DESC, attempt DESC, run_id DESC) AS k
           FROM load_runs WHERE status = 'success' AND finished_at IS NOT NULL)
SELECT * FROM raw_employment r
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.period = r.period AND l.finished_at = r.loaded_at AND k > 1)
   OR EXISTS (SELECT 1 FROM l WHERE l.period = r.period AND l.finished_at = r.loaded_at AND k = 1)
"""
