"""The whole chain, and upserts of revised workbooks into the raw zone.

``refresh``: ingest the landed workbooks, replace their periods in the raw zone, enrich, write the
processed dataset and replace the stored table. Every step either overwrites exactly the
partitions it owns or replaces a whole dataset, so rerunning the chain, or resuming it after a
stop at any step, gives the same rows.

``merge_revised``: revised rows replace the raw rows of the same area and year; all other raw rows
stay. It is an anti join of raw rows against the new keys plus a union. ``merge_into_zone`` applies it to
a stored raw zone and rewrites only the periods that change.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType

from laborpanel.operators.loads import accepted_file
from laborpanel.operators.lookup import bounded_broadcast
from laborpanel.plans.enrich import enrich_employment
from laborpanel.plans.ingest import (
    INGEST_EMPLOYMENT_SHEETS_SQL,
    add_quarantine,
    ingest_employment_sheets,
    split_typed,
    staged_employment_rows,
)
from laborpanel.schemas import PROCESSED_COLUMNS, RAW_COLUMNS, RAW_CORE_COLUMNS, RAW_SCHEMA
from laborpanel.sinks.catalog import switch_table_as_select
from laborpanel.sinks.files import small_tasks, write_parquet, write_period_parquet
from laborpanel.sources.tables import read_table
from laborpanel.storage import new_run_folder


def as_raw_rows(ingested: DataFrame, loaded_at: datetime, clock: DataType = TimestampType()) -> DataFrame:
    """Ingested rows in the raw-zone layout: the workbook becomes ``source_file``.

    ``clock`` is the type of ``loaded_at`` in the zone, with or without a time zone.
    """
    return ingested.select(
        *RAW_CORE_COLUMNS,
        "period",
        F.col("file").alias("source_file"),
        F.lit(loaded_at).cast(clock).alias("loaded_at"),
    )


def replace_periods(raw: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Raw rows of periods absent from ``new_rows``, plus all of ``new_rows``.

    Raw rows of a replaced period vanish even when the new rows lack their area.
    """
    periods = new_rows.select("period").distinct()
    kept = raw.join(periods, "period", "left_anti")
    return kept.select(*RAW_COLUMNS).unionByName(new_rows.select(*RAW_COLUMNS))


def refreshed_processed(grid: DataFrame, raw: DataFrame, states: DataFrame) -> DataFrame:
    """The chain's result without writing anything: processed rows plus ``period``."""
    new, _ = ingest_employment_sheets(grid)
    loaded_at = datetime(1970, 1, 1)
    zone = replace_periods(raw, as_raw_rows(new, loaded_at))
    return enrich_employment(zone, states, extra=("period",))


def zone_schema(spark: SparkSession, raw_zone: str) -> StructType:
    """The raw zone's own schema, or the library's for a zone without files."""
    try:
        return spark.read.parquet(raw_zone).select(*RAW_COLUMNS).schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return RAW_SCHEMA


def load_raw_rows(new: DataFrame, raw_zone: str) -> DataFrame:
    """Adds ingested rows to the raw zone and returns the whole zone.

    Rows replace those of the same period. Workbooks whose names give no period are kept beside
    the zone, in ``<raw_zone>_without_period``, one partition each: they replace only an earlier
    load of the same workbook.
    """
    spark = new.sparkSession
    schema, apart = zone_schema(spark, raw_zone), f"{raw_zone}_without_period"
    loaded_at = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = as_raw_rows(new, loaded_at, schema["loaded_at"].dataType)
    write_period_parquet(rows.where("period is not null"), raw_zone, "period")
    write_period_parquet(rows.where("period is null"), apart, "source_file")
    zones = [spark.read.schema(schema).parquet(path).select(*RAW_COLUMNS) for path in (raw_zone, apart)]
    return zones[0].unionByName(zones[1])


def refresh(
    spark: SparkSession,
    grid: DataFrame,
    raw_zone: str,
    states: DataFrame,
    folder: str,
    table: str,
) -> DataFrame:
    """Runs the chain against the raw zone at ``raw_zone`` (partitioned by period).

    Adds to the quarantine in ``<folder>/quarantine``, replaces the landed periods in the raw zone
    (see ``load_raw_rows``), writes ``<folder>/processed`` and replaces stored table ``table``
    partitioned by year. Returns the stored table read back (processed columns and period).
    """
    new, quarantine = split_typed(staged_employment_rows(spark, grid, folder))
    add_quarantine(quarantine, grid.filter(accepted_file("file")), folder)
    zone = load_raw_rows(new, raw_zone)
    processed_path = write_parquet(
        enrich_employment(zone, states, extra=("period",)), f"{folder}/processed"
    )
    stored = switch_table_as_select(
        spark.read.parquet(processed_path),
        table,
        partition_by=("year",),
        columns=[*PROCESSED_COLUMNS, "period"],
    )
    return stored


def seed_raw_zone(raw: DataFrame, path: str) -> str:
    """Writes a raw-zone table as a dataset partitioned by period, the layout loads maintain.

    A one-time migration: afterwards every refresh rewrites only the periods it lands.
    """
    return write_parquet(raw.select(*RAW_COLUMNS), path, partition_by=("period",))


# ------------------------------------------------------------------------------ merge

MERGE_KEY = ["LAUS_code", "year"]
# File names are broadcast up to this many; more are joined by shuffling.
MERGED_FILES_MAX_ROWS = 100_000
MERGED_COLUMNS = [*RAW_CORE_COLUMNS, "period"]


def merge_revised(
    new_rows: DataFrame,
    raw: DataFrame,
    loaded_at: datetime | None = None,
    clock: DataType = TimestampType(),
) -> DataFrame:
    """Upsert by ``(LAUS_code, year)``: every new row, plus raw rows whose key is not new.

    ``new_rows`` are ingested rows (with ``file``); ``raw`` is in the raw-zone layout. Keys with a
    NULL part never match, so such new rows are added. New rows keep their workbook as
    ``source_file``; raw rows without a full key that came from the same workbooks make way, so
    merging a workbook again changes nothing. Areas that a re-issued workbook omits keep their row.
    """
    loaded_at = loaded_at or datetime.now(timezone.utc).replace(tzinfo=None)
    new = as_raw_rows(new_rows, loaded_at, clock)
    merged_files = bounded_broadcast(
        new.select("source_file").distinct().withColumn("merged", F.lit(True)), MERGED_FILES_MAX_ROWS
    )
    no_key = F.col("LAUS_code").isNull() | F.col("year").isNull()
    kept = (
        raw.join(new.select(*MERGE_KEY), MERGE_KEY, "left_anti")
        .join(merged_files, "source_file", "left")
        .where(~(no_key & F.col("merged").isNotNull()))
    )
    return new.select(*RAW_COLUMNS).unionByName(kept.select(*RAW_COLUMNS))


def rewrite_periods(rows: DataFrame, periods: set[int | None], raw_zone: str, folder: str) -> None:
    """Makes ``rows`` all that the raw zone holds of ``periods``; ``rows`` may read the zone.

    They are written to ``folder`` first. A period that has none is left empty.
    """
    spark = rows.sparkSession
    staged = spark.read.parquet(write_parquet(rows, f"{folder}/rewritten-{uuid.uuid4().hex[:8]}"))
    write_period_parquet(staged, raw_zone, "period")
    for period in periods - {row["period"] for row in staged.select("period").distinct().collect()}:
        name = "__HIVE_DEFAULT_PARTITION__" if period is None else period
        write_parquet(staged.limit(0).drop("period"), f"{raw_zone}/period={name}")


def merge_into_zone(new: DataFrame, raw_zone: str, folder: str) -> DataFrame:
    """Merges ingested rows into the raw zone by area and year; returns the whole zone.

    Only periods that change are rewritten: those of the new rows, and those with rows that the new
    ones replace. To find them, three columns of the zone are read. The changed periods are written
    to ``folder`` first, so a merge that stops halfway is repeated without loss.
    """
    spark, schema = new.sparkSession, zone_schema(new.sparkSession, raw_zone)
    zone = spark.read.schema(schema).parquet(raw_zone).select(*RAW_COLUMNS)
    no_key = F.col("LAUS_code").isNull() | F.col("year").isNull()
    replaced = zone.join(new.select(*MERGE_KEY), MERGE_KEY, "left_semi").select("period")
    merged_files = new.select(F.col("file").alias("source_file")).distinct()
    again = zone.where(no_key).join(merged_files, "source_file", "left_semi")
    touched = new.select("period").union(replaced).union(again.select("period")).distinct()
    with small_tasks(spark):
        periods = {row["period"] for row in touched.collect()}  # one row per year

    changing = F.col("period").isin(*[p for p in periods if p is not None])
    changing = F.coalesce(changing, F.lit(None in periods))
    loaded_at = datetime.now(timezone.utc).replace(tzinfo=None)
    merged = merge_revised(new, zone.where(changing), loaded_at, schema["loaded_at"].dataType)
    rewrite_periods(merged, periods, raw_zone, folder)
    return spark.read.schema(schema).parquet(raw_zone).select(*RAW_COLUMNS)


def merge_revised_periods(spark: SparkSession, grid: DataFrame, raw_zone: str, folder: str) -> DataFrame:
    """Ingests the workbooks of ``grid`` and merges them into the raw zone at ``raw_zone``."""
    new, quarantine = split_typed(staged_employment_rows(spark, grid, folder))
    add_quarantine(quarantine, grid.filter(accepted_file("file")), folder)
    return merge_into_zone(new, raw_zone, folder).select(*MERGED_COLUMNS)


def merge_revised_periods_job(spark: SparkSession, tables: str) -> DataFrame:
    """Merges the landed workbooks into a fresh raw zone made from the loaded rows."""
    folder = new_run_folder(spark, "merged")
    zone = seed_raw_zone(read_table(spark, tables, "raw_employment"), f"{folder}/raw")
    return merge_revised_periods(spark, read_table(spark, tables, "sheet_rows"), zone, folder)


def labor_force_participation_job(spark: SparkSession, tables: str) -> DataFrame:
    from laborpanel.plans.population import labor_force_participation, population_rows

    processed = refreshed_processed(
        read_table(spark, tables, "sheet_rows"),
        read_table(spark, tables, "raw_employment"),
        read_table(spark, tables, "state_codes"),
    )
    population = population_rows(read_table(spark, tables, "population_rows"))
    return labor_force_participation(population, processed.filter(F.col("year") == 2021))


# ---------------------------------------------------------------- the same rules in SQL (DuckDB dialect), for tests

_NEW = f"n AS ({INGEST_EMPLOYMENT_SHEETS_SQL})"

MERGE_REVISED_PERIODS_SQL = f"""WITH {_NEW}
SELECT LAUS_code, state_fips, county_fips, county_state, year, labor_force, employed, unemployed,
       unemployment_rate, fips, period FROM n
UNION ALL
SELECT r.LAUS_code, r.state_fips, r.county_fips, r.county_state, r.year, r.labor_force, r.employed,
       r.unemployed, r.unemployment_rate, r.fips, r.period
FROM raw_employment r
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.LAUS_code = r.LAUS_code AND n.year = r.year)
"""

REFRESH_EMPLOYMENT_END_TO_END_SQL = f"""WITH {_NEW},
z AS (SELECT LAUS_code, state_fips, county_fips, county_state, year, labor_force, employed, unemployed,
             unemployment_rate, fips, period FROM raw_employment
      WHERE period NOT IN (SELECT period FROM n WHERE period IS NOT NULL)
      UNION ALL
      SELECT LAUS_code, state_fips, county_fips, county_state, year, labor_force, employed, unemployed,
             unemployment_rate, fips, period FROM n)
SELECT z.year, z.fips, z.state_fips, z.county_fips, string_split(z.county_state, ', ')[2] AS state,
       sc.state_name AS state_full, string_split(z.county_state, ', ')[1] AS county,
       z.labor_force, z.employed, z.unemployed, z.unemployment_rate, z.period
FROM z LEFT JOIN state_codes sc ON sc.state_abbr = string_split(z.county_state, ', ')[2]
"""
