"""Bookkeeping over landed files and load attempts: what landed, what loaded, what to retry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORKBOOK_SUFFIX = ".xlsx"


def accepted_file(file="file", suffix: str = WORKBOOK_SUFFIX):
    """True when the name ends in the workbook suffix (case-sensitive)."""
    return (F.col(file) if isinstance(file, str) else file).endswith(suffix)


def filter_source_format(landing: DataFrame, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """One row per landed file name: accepted or not, its latest arrival and its arrival count."""
    agg = landing.groupBy("file").agg(
        F.max_by("size_bytes", F.struct("landed_at", "size_bytes")).alias("last_size"),
        F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("arrivals"),
    )
    return agg.select(
        "file", accepted_file("file", suffix).alias("accepted"), "last_size", "last_landed_at", "arrivals"
    )


def load_run_summary(runs: DataFrame) -> DataFrame:
    """Per period: files, files loaded, attempts, failures, running/stopped runs, rows written."""
    ok = F.col("status") == "success"
    return runs.groupBy("period").agg(
        F.count_distinct("file").alias("files"),
        F.count_distinct(F.when(ok, F.col("file"))).alias("loaded_files"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "running", 1)).alias("running"),
        F.sum(F.when(ok, F.col("rows_written"))).alias("rows_written"),
        F.max("finished_at").alias("last_finished"),
    )


def resume_interrupted_loads(runs: DataFrame) -> DataFrame:
    """Files with no successful run, their attempt count and their last run's outcome.

    The last run is the highest attempt, then the latest start, then the highest run id.
    """
    last = F.struct(
        "attempt", "started_at", "run_id", "status", "finished_at", "period"
    )
    agg = runs.groupBy("file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status") == "success").alias("_any_success"),
        F.max(last).alias("_last"),
    )
    pending = agg.filter(~F.col("_any_success"))
    return pending.select(
        "file",
        F.col("_last.period").alias("period"),
        "attempts",
        F.col("_last.status").alias("last_status"),
        F.col("_last.started_at").alias("last_started_at"),
        (
            (F.col("_last.status") == "running") | F.col("_last.finished_at").isNull()
        ).alias("stopped"),
    )


def landed_not_loaded(
    landing: DataFrame, runs: DataFrame, suffix: str = WORKBOOK_SUFFIX
) -> DataFrame:
    """Accepted landed workbooks whose latest arrival has no successful load finished after it."""
    landed = (
        landing.filter(accepted_file("file", suffix))
        .groupBy("file")
        .agg(F.max("landed_at").alias("last_landed_at"))
    )
    loaded = (
        runs.filter(F.col("status") == "success")
        .groupBy("file")
        .agg(F.max("finished_at").alias("last_success_at"))
    )
    both = landed.join(loaded, "file", "left")
    return both.filter(
        F.col("last_success_at").isNull() | (F.col("last_success_at") < F.col("last_landed_at"))
    ).select("file", "last_landed_at", "last_success_at")


def load_row_reconciliation(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows reported by successful loads against rows present in the raw zone, per period."""
    expected = (
        runs.filter(F.col("status") == "success")
        .groupBy("period")
        .agg(F.sum("rows_written").alias("expected"))
    )
    actual = raw.groupBy("period").agg(F.count(F.lit(1)).alias("actual"))
    both = expected.join(actual, "period", "full")
    e = F.coalesce("expected", F.lit(0)).cast("bigint")
    a = F.coalesce("actual", F.lit(0)).cast("bigint")
    return both.select("period", e.alias("expected"), a.alias("actual"), (a - e).alias("difference"))


FILTER_SOURCE_FORMAT_SQL = """
SELECT file, file LIKE '%.xlsx' AS accepted, arg_max(size_bytes, (landed_at, size_bytes)) AS last_size,
       max(landed_at) AS last_landed_at, CAST(count(*) AS BIGINT) AS arrivals
FROM landing_log GROUP BY file
"""

LOAD_RUN_SUMMARY_SQL = """
SELECT period, CAST(count(DISTINCT file) AS BIGINT) AS files,
       CAST(count(DISTINCT file) FILTER (WHERE status = 'success') AS BIGINT) AS loaded_files,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'running') AS BIGINT) AS running,
       CAST(sum(rows_written) FILTER (WHERE status = 'success') AS BIGINT) AS rows_written,
       max(finished_at) AS last_finished
FROM load_runs GROUP BY period
"""

RESUME_INTERRUPTED_LOADS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY file ORDER BY attempt DESC, started_at DESC, run_id DESC) AS rn,
         count(*) OVER (PARTITION BY file) AS attempts,
         bool_or(status = 'success') OVER (PARTITION BY file) AS any_success
  FROM load_runs)
SELECT file, period, CAST(attempts AS BIGINT) AS attempts, status AS last_status,
       started_at AS last_started_at, (status = 'running' OR finished_at IS NULL) AS stopped
FROM r WHERE rn = 1 AND NOT any_success
"""

LANDED_NOT_LOADED_SQL = """
WITH l AS (SELECT file, max(landed_at) AS last_landed_at FROM landing_log WHERE file LIKE '%.xlsx' GROUP BY file),
s AS (SELECT file, max(finished_at) AS last_success_at FROM load_runs WHERE status = 'success' GROUP BY file)
SELECT l.file, l.last_landed_at, s.last_success_at FROM l LEFT JOIN s USING (file)
WHERE s.last_success_at IS NULL OR s.last_success_at < l.last_landed_at
"""

LOAD_ROW_RECONCILIATION_SQL = """
WITH e AS (SELECT period, sum(rows_written) AS expected FROM load_runs WHERE status = 'success' GROUP BY 1),
a AS (SELECT period, count(*) AS actual FROM raw_employment GROUP BY 1),
p AS (SELECT period FROM e UNION SELECT period FROM a)
SELECT p.period, CAST(coalesce(expected, 0) AS BIGINT) AS expected, CAST(coalesce(actual, 0) AS BIGINT) AS actual,
       CAST(coalesce(actual, 0) - coalesce(expected, 0) AS BIGINT) AS difference
FROM p LEFT JOIN e USING (period) LEFT JOIN a USING (period)
"""
