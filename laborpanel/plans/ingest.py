"""Workbook ingest: decoded employment grids become typed raw-zone rows.

Per file: keep only workbooks (``.xlsx``, case-sensitive), drop the header, five preamble rows and
the three footer rows, replace the whole-cell marker ``N.A.`` with 0, take cells 0-4 and 6-9 by
position (cell 5 is a blank spacer), parse the numbers tolerantly and tag each row with the period
read from the workbook name. Rows whose number text does not parse are quarantined with the names
of the columns at fault instead of failing the whole load.

The plan is narrow: one grouped aggregate for the per-file last row (combined map-side, joined
back with a broadcast when the file list is small), then a projection in whole-stage code
generation. No Python runs on the executors.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpanel.functions.numbers import is_bad_number, parse_decimal, parse_integral
from laborpanel.functions.periods import period_from_file
from laborpanel.functions.text import concat_key
from laborpanel.operators.grid import MISSING_MARKER, trim_rows
from laborpanel.operators.loads import WORKBOOK_SUFFIX, accepted_file
from laborpanel.schemas import INGEST_COLUMNS, LOAD_RUNS_SCHEMA
from laborpanel.sinks.files import write_parquet, write_period_parquet
from laborpanel.sources.tables import read_table
from laborpanel.sources.workbooks import decode_workbooks, read_workbook_files
from laborpanel.storage import new_run_folder

log = logging.getLogger(__name__)

# Sheet layout: header row, five preamble rows, data rows, three footer rows.
PREAMBLE_ROWS = 5
FOOTER_ROWS = 3

# Cell positions of the data columns; position 5 is the blank spacer.
TEXT_CELLS = {"LAUS_code": 0, "state_fips": 1, "county_fips": 2, "county_state": 3}
INTEGRAL_CELLS = {"year": (4, "int"), "labor_force": (6, "bigint"), "employed": (7, "bigint"),
                  "unemployed": (8, "bigint")}
DECIMAL_CELLS = {"unemployment_rate": 9}
# Order in which faulty columns are reported.
NUMBER_COLUMNS = ["year", "labor_force", "employed", "unemployed", "unemployment_rate"]


def employment_data_rows(grid: DataFrame, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Data rows of accepted workbooks: preamble and footer rows removed, per file."""
    return trim_rows(grid.filter(accepted_file("file", suffix)), PREAMBLE_ROWS, FOOTER_ROWS)


def typed_employment_rows(data: DataFrame, sentinel: str = MISSING_MARKER) -> DataFrame:
    """Types data rows; adds ``bad_columns`` (numbers that did not parse) and keeps ``cells``.

    Three narrow projections: cells are picked and sentinel-replaced one by one, then parsed, then
    checked. Each stage references the previous one's columns, so every cell is replaced and
    parsed once (Catalyst does not inline an expensive expression into several uses).
    """
    positions = {**TEXT_CELLS, **{n: i for n, (i, _) in INTEGRAL_CELLS.items()}, **DECIMAL_CELLS}
    cell = F.col("cells")
    picked = data.select(
        "file",
        "row_no",
        "cells",
        *[
            F.when(F.get(cell, i) == sentinel, F.lit("0")).otherwise(F.get(cell, i)).alias(f"_t_{n}")
            for n, i in positions.items()
        ],
    )
    parsed = picked.select(
        "*",
        *[
            parse_integral(F.col(f"_t_{n}"), dtype).alias(n)
            for n, (_, dtype) in INTEGRAL_CELLS.items()
        ],
        *[parse_decimal(F.col(f"_t_{n}")).alias(n) for n in DECIMAL_CELLS],
    )
    # names of faulty columns joined with commas (NULLs skipped); no lambda, so it stays in codegen
    bad = F.concat_ws(
        ",", *[F.when(is_bad_number(F.col(f"_t_{n}"), F.col(n)), F.lit(n)) for n in NUMBER_COLUMNS]
    )
    flagged = parsed.withColumn("_bad", bad)
    return flagged.select(
        "file",
        "row_no",
        *[F.col(f"_t_{n}").alias(n) for n in TEXT_CELLS],
        *NUMBER_COLUMNS,
        concat_key(F.col("_t_state_fips"), F.col("_t_county_fips")).alias("fips"),
        period_from_file("file").alias("period"),
        F.when(F.col("_bad") == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.col("_bad"), ","))
        .alias("bad_columns"),
        "cells",
    )


def rows_where(df: DataFrame, condition, columns: list[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``, evaluated after ``df``.

    A plain ``filter`` would be pushed below the projections that compute ``condition`` and
    recompute every parse there. Emitting the kept rows through a generator (``inline`` of a
    one-element array, or of NULL to drop the row) keeps the filter above them, so each cell is
    parsed once.
    """
    kept = F.when(condition, F.array(F.struct(*columns)))
    return df.select(F.inline(kept)).select(*columns)


def ingest_employment_sheets(grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns (rows, quarantine). ``rows`` has the ingest columns (``file, row_no``, the ten raw
    columns, ``period``); ``quarantine`` has ``file, row_no, bad_columns, cells`` with the
    original cells."""
    return split_typed(typed_employment_rows(employment_data_rows(grid)))


def split_typed(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows split into rows to load and rows to quarantine."""
    rows = rows_where(typed, F.size("bad_columns") == 0, INGEST_COLUMNS)
    quarantine = rows_where(
        typed, F.size("bad_columns") > 0, ["file", "row_no", "bad_columns", "cells"]
    )
    return rows, quarantine


def staged_employment_rows(spark: SparkSession, grid: DataFrame, folder: str) -> DataFrame:
    """Typed data rows of ``grid``, written once, because loading and quarantine both need them."""
    typed = typed_employment_rows(employment_data_rows(grid))
    return spark.read.parquet(write_parquet(typed, f"{folder}/typed-{uuid.uuid4().hex[:8]}"))


def skipped_files(grid: DataFrame, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Files of the grid that are not workbooks by their suffix."""
    return grid.select("file").distinct().filter(~accepted_file("file", suffix))


def report_skipped(grid: DataFrame, folder: str) -> str:
    """Writes the skipped file names beside the raw zone and logs where they are."""
    path = f"{folder}/skipped_files"
    write_parquet(skipped_files(grid), path)
    log.warning("files skipped for their format are listed in %s", path)
    return path


QUARANTINE_SCHEMA = "file string, row_no int, bad_columns array<string>, cells array<string>, run string"


def add_quarantine(quarantine: DataFrame, files: DataFrame, folder: str) -> str:
    """Adds one run's quarantined rows and the ``files`` it covered to those of earlier runs.

    Earlier runs are never touched; ``current_quarantine`` tells which rows still hold.
    """
    run = F.lit(f"run-{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}")
    for rows, name in ((quarantine, "quarantine"), (files.select("file").distinct(), "quarantined_runs")):
        rows.withColumn("run", run).write.mode("append").partitionBy("run").parquet(f"{folder}/{name}")
    return f"{folder}/quarantine"


def current_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows of the latest run of each file: ``file, row_no, bad_columns, cells``."""
    runs = spark.read.schema("file string, run string").parquet(f"{folder}/quarantined_runs")
    latest = runs.groupBy("file").agg(F.max("run").alias("run"))
    rows = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{folder}/quarantine")
    return rows.join(latest, ["file", "run"], "left_semi").drop("run")


def ingest_job(
    spark: SparkSession, grid: DataFrame, folder: str
) -> tuple[DataFrame, str, str]:
    """Ingests a grid into ``<folder>/raw`` (replacing only the periods present), adds to the
    quarantine in ``<folder>/quarantine`` and writes skipped names to ``<folder>/skipped_files``.

    Workbooks whose names give no period go to ``<folder>/raw_without_period``, one partition
    each, so they never replace one another. Returns (rows read back, raw path, quarantine
    path). A rerun gives the same raw zone.
    """
    rows, quarantine = split_typed(staged_employment_rows(spark, grid, folder))
    report_skipped(grid, folder)
    raw_path = write_period_parquet(rows.where("period is not null"), f"{folder}/raw", "period")
    apart = write_period_parquet(
        rows.where("period is null"), f"{folder}/raw_without_period", "file"
    )
    q_path = add_quarantine(quarantine, grid.filter(accepted_file("file")), folder)
    loaded = [spark.read.schema(rows.schema).parquet(p).select(*INGEST_COLUMNS) for p in (raw_path, apart)]
    return loaded[0].unionByName(loaded[1]), raw_path, q_path


def ingest_workbook_folder(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Loads all workbooks of a landing folder into the raw zone under ``folder``; returns its rows.

    Each workbook is decoded once. Files of other formats are listed in ``<folder>/skipped_files``
    and workbooks that can't be decoded in ``<folder>/undecodable_files``; neither stops the rest.
    """
    staged = f"{folder}/decoded-{uuid.uuid4().hex[:8]}"
    grid, errors = decode_workbooks(spark, landing, staged, glob=f"*{WORKBOOK_SUFFIX}")
    write_parquet(errors, f"{folder}/undecodable_files")
    log.warning("workbooks that could not be decoded are listed in %s/undecodable_files", folder)
    rows, _, _ = ingest_job(spark, grid, folder)
    listed = read_workbook_files(spark, landing).select(F.element_at(F.split("path", "/"), -1).alias("file"))
    report_skipped(listed, folder)
    return rows


def ingest_employment_sheets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest every landed workbook grid of ``tables`` into a fresh raw zone; returns its rows."""
    grid = read_table(spark, tables, "sheet_rows")
    rows, _, _ = ingest_job(spark, grid, new_run_folder(spark, "ingest"))
    return rows


def quarantine_bad_sheet_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    """Data rows that cannot be typed, with the faulty columns, written beside a raw zone."""
    grid = read_table(spark, tables, "sheet_rows")
    _, quarantine = ingest_employment_sheets(grid)
    path = write_parquet(quarantine, f"{new_run_folder(spark, 'ingest')}/quarantine")
    return spark.read.parquet(path)


# ------------------------------------------------------------------------------ backfill


def pending_files(grid: DataFrame, runs: DataFrame, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Accepted workbooks with rows in the grid and no successful load of that exact name."""
    loaded = runs.filter(F.col("status") == "success").select("file").distinct()
    return (
        grid.filter(accepted_file("file", suffix))
        .select("file")
        .distinct()
        .join(loaded, "file", "left_anti")
    )


def backfill(
    spark: SparkSession, grid: DataFrame, runs_path: str, raw_path: str, folder: str
) -> DataFrame:
    """Loads every pending workbook and records one successful run per loaded file.

    The raw zone is partitioned by period and source workbook, and each load replaces only its own
    workbooks' partitions, so periods and files are independent and a rerun after a stop neither
    loses nor repeats rows. Runs are recorded after the data is written; a stop in between only
    means the file is loaded again, identically, next time.
    """
    runs = spark.read.parquet(runs_path)
    # the pending list is fixed before any run is recorded, so later reads see the same files
    todo_path = write_parquet(pending_files(grid, runs), f"{folder}/pending-{uuid.uuid4().hex[:8]}")
    todo = spark.read.parquet(todo_path)
    rows, quarantine = ingest_employment_sheets(grid.join(todo, "file", "left_semi"))
    started = datetime.now(timezone.utc).replace(tzinfo=None)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period", "file")
        .parquet(raw_path)
    )
    add_quarantine(quarantine, todo, folder)
    # With nothing ever loaded there is no file to take the schema from.
    written = spark.read.schema(rows.schema).parquet(raw_path).join(todo, "file", "left_semi")
    per_file = written.groupBy("file").agg(F.count(F.lit(1)).alias("rows_written"))
    prior = runs.groupBy("file").agg(F.max("attempt").alias("_last_attempt"))
    record = (
        todo.join(per_file, "file", "left")
        .join(prior, "file", "left")
        .select(
            F.abs(F.xxhash64("file", F.lit(started.isoformat()))).alias("run_id"),
            "file",
            period_from_file("file").alias("period"),
            (F.coalesce("_last_attempt", F.lit(0)) + 1).cast("int").alias("attempt"),
            F.lit(started).alias("started_at"),
            F.current_timestamp().alias("finished_at"),
            F.lit("success").alias("status"),
            F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
            F.lit(None).cast("string").alias("message"),
        )
    )
    record.select(*LOAD_RUNS_SCHEMA.fieldNames()).write.mode("append").parquet(runs_path)
    return written.select(*INGEST_COLUMNS)


def backfill_pending_periods_job(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill from the landed grids of ``tables`` against its load history, in a fresh folder."""
    folder = new_run_folder(spark, "backfill")
    runs_path = f"{folder}/load_runs"
    write_parquet(read_table(spark, tables, "load_runs"), runs_path)
    grid = read_table(spark, tables, "sheet_rows")
    return backfill(spark, grid, runs_path, f"{folder}/raw", folder)


# The ingest rules in SQL (DuckDB dialect) over a ``sheet_rows`` view.
_TRIM = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"
_INT = r"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS {ty}) END"
_DEC = r"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"

TYPED_EMPLOYMENT_ROWS_SQL = f"""
WITH f AS (SELECT file, max(row_no) AS m FROM sheet_rows GROUP BY file),
d AS (SELECT s.file, s.row_no, s.cells,
             list_transform(s.cells, lambda x: CASE WHEN x = 'N.A.' THEN '0' ELSE x END) AS c
      FROM sheet_rows s JOIN f USING (file)
      WHERE s.file LIKE '%.xlsx' AND s.row_no > 5 AND s.row_no <= f.m - 3),
t AS (SELECT *, {_TRIM.format('c[5]')} AS y, {_TRIM.format('c[7]')} AS lf, {_TRIM.format('c[8]')} AS em,
             {_TRIM.format('c[9]')} AS un, {_TRIM.format('c[10]')} AS r FROM d),
p AS (SELECT *, {_INT.format(t='y', ty='INTEGER')} AS year, {_INT.format(t='lf', ty='BIGINT')} AS labor_force,
             {_INT.format(t='em', ty='BIGINT')} AS employed, {_INT.format(t='un', ty='BIGINT')} AS unemployed,
             {_DEC.format(t='r')} AS unemployment_rate,
             TRY_CAST(regexp_extract(file, 'laucnty([0-9]{{2}})', 1) AS INTEGER) AS yy FROM t)
SELECT file, row_no, c[1] AS LAUS_code, c[2] AS state_fips, c[3] AS county_fips, c[4] AS county_state,
       year, labor_force, employed, unemployed, unemployment_rate, c[2] || c[3] AS fips,
       CASE WHEN yy IS NULL THEN NULL WHEN yy >= 90 THEN 1900 + yy ELSE 2000 + yy END AS period,
       list_filter([CASE WHEN c[5] IS NOT NULL AND year IS NULL THEN 'year' END,
                    CASE WHEN c[7] IS NOT NULL AND labor_force IS NULL THEN 'labor_force' END,
                    CASE WHEN c[8] IS NOT NULL AND employed IS NULL THEN 'employed' END,
                    CASE WHEN c[9] IS NOT NULL AND unemployed IS NULL THEN 'unemployed' END,
                    CASE WHEN c[10] IS NOT NULL AND unemployment_rate IS NULL THEN 'unemployment_rate' END],
                   lambda x: x IS NOT NULL) AS bad_columns,
       cells
FROM p
"""

INGEST_EMPLOYMENT_SHEETS_SQL = f"""
SELECT file, row_no, LAUS_code, state_fips, county_fips, county_state, year, labor_force, employed,
       unemployed, unemployment_rate, fips, period
FROM ({TYPED_EMPLOYMENT_ROWS_SQL}) WHERE len(bad_columns) = 0
"""

QUARANTINE_BAD_SHEET_ROWS_SQL = f"""
SELECT file, row_no, bad_columns, cells FROM ({TYPED_EMPLOYMENT_ROWS_SQL}) WHERE len(bad_columns) > 0
"""

BACKFILL_PENDING_PERIODS_SQL = f"""
SELECT * FROM ({INGEST_EMPLOYMENT_SHEETS_SQL}) i
WHERE i.file NOT IN (SELECT file FROM load_runs WHERE status = 'success')
"""
