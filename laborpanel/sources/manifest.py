"""The period manifest: one row per reporting year with the names its files carry.

Workbooks are published as ``laucnty{yy}*.xlsx`` and loaded into ``us_employment_{yyyy}.parquet``.
The manifest is generated with ``spark.range`` (one row per year, so its size is bounded by the
year span) and joined to file listings on the two-digit year, never by parsing a two-digit year
back into a date (which would read '90' as 2090).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpanel.functions.periods import FIRST_YEAR, LAST_YEAR, format_period
from laborpanel.operators.lookup import bounded_broadcast

SOURCE_PREFIX = "laucnty"
TARGET_PREFIX = "us_employment_"


def period_manifest(
    spark: SparkSession,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    source_prefix: str = SOURCE_PREFIX,
    target_prefix: str = TARGET_PREFIX,
) -> DataFrame:
    """``period, yy, source_name, target_name`` for every year in ``[first, last]``."""
    if last - first >= 100:
        raise ValueError("two-digit years are ambiguous over a span of 100 years or more")
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("period"))
    yy = format_period("period", 2)
    return years.select(
        "period",
        yy.alias("yy"),
        F.concat(F.lit(source_prefix), yy, F.lit(".xlsx")).alias("source_name"),
        F.concat(F.lit(target_prefix), format_period("period", 4), F.lit(".parquet")).alias(
            "target_name"
        ),
    )


def tag_periods(
    files: DataFrame, manifest: DataFrame, file_col: str = "file", source_prefix: str = SOURCE_PREFIX
) -> DataFrame:
    """Adds ``period`` to a file listing by the two digits after ``source_prefix`` (NULL if none).

    An equi-join on the two-digit year against the manifest, broadcast after a size check.
    """
    digits = F.regexp_extract(F.col(file_col), source_prefix + r"([0-9]{2})", 1)
    m = bounded_broadcast(manifest.select(F.col("yy").alias("_yy"), "period"), 1000)
    return files.withColumn("_yy", digits).join(m, "_yy", "left").drop("_yy")


def period_status(manifest: DataFrame, landing: DataFrame, runs: DataFrame) -> DataFrame:
    """The manifest with each year's workbooks: how many are known, landed and loaded.

    ``status`` is ``loaded`` when all known workbooks of the year are, ``partial`` when some are,
    ``landed`` when none is but one has arrived, else ``absent``. ``landing`` has a ``file``
    column, ``runs`` also ``status``. Repeated arrivals and attempts count once.
    """
    seen = landing.select("file", F.lit(1).alias("landed"), F.lit(0).alias("loaded")).unionByName(
        runs.select(
            "file",
            F.lit(0).alias("landed"),
            F.when(F.col("status") == "success", 1).otherwise(0).alias("loaded"),
        )
    )
    named = F.regexp_extract("file", f"^{SOURCE_PREFIX}([0-9]{{2}})(?s:.*)\\.xlsx\\z", 1)
    per_year = (
        seen.groupBy("file")
        .agg(F.max("landed").alias("landed"), F.max("loaded").alias("loaded"))
        .groupBy(named.alias("yy"))
        .agg(
            F.count("*").alias("files"),
            F.sum("landed").alias("landed_files"),
            F.sum("loaded").alias("loaded_files"),
        )
    )
    counts = ["files", "landed_files", "loaded_files"]
    loaded = F.col("loaded_files")
    return (
        manifest.join(per_year, "yy", "left")
        .na.fill(0, counts)
        .select(
            "period",
            "source_name",
            "target_name",
            *counts,
            F.when((loaded > 0) & (loaded == F.col("files")), "loaded")
            .when(loaded > 0, "partial")
            .when(F.col("landed_files") > 0, "landed")
            .otherwise("absent")
            .alias("status"),
        )
    )


def pending_periods(manifest: DataFrame, loaded: DataFrame) -> DataFrame:
    """Manifest rows whose period has no load yet (``loaded`` has a ``period`` column)."""
    return manifest.join(loaded.select("period").distinct(), "period", "left_anti")


# The status of every expected year in SQL (DuckDB dialect), for tests.
PERIOD_STATUS_SQL = r"""
WITH f AS (SELECT file, max(a) AS a, max(b) AS b FROM (
             SELECT file, 1 AS a, 0 AS b FROM landing_log
             UNION ALL SELECT file, 0, CAST(status = 'success' AS INTEGER) FROM load_runs)
           WHERE starts_with(file, 'laucnty') AND ends_with(file, '.xlsx') GROUP BY file),
y AS (SELECT CAST(range AS INTEGER) AS period, right(CAST(range AS VARCHAR), 2) AS yy FROM range(1990, 2022)),
c AS (SELECT period, yy, count(file) AS n, coalesce(sum(a), 0) AS a, coalesce(sum(b), 0) AS b
      FROM y LEFT JOIN f ON substr(file, 8, 2) = yy GROUP BY ALL)
SELECT period, 'laucnty' || yy || '.xlsx' AS source_name,
       'us_employment_' || period || '.parquet' AS target_name, CAST(n AS BIGINT) AS files,
       CAST(a AS BIGINT) AS landed_files, CAST(b AS BIGINT) AS loaded_files,
       CASE WHEN b > 0 AND b = n THEN 'loaded' WHEN b > 0 THEN 'partial' WHEN a > 0 THEN 'landed'
            ELSE 'absent' END AS status
FROM c
"""
