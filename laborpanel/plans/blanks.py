"""Republishing the processed table with blanks in state and year filled from what is known."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from laborpanel.operators.lookup import STATE_LOOKUP_MAX_ROWS, bounded_broadcast
from laborpanel.plans.enrich import ENRICH_EMPLOYMENT_SQL, enrich_employment
from laborpanel.schemas import PROCESSED_COLUMNS
from laborpanel.sinks.catalog import switch_table_as_select
from laborpanel.sources.tables import read_table
from laborpanel.storage import new_run_folder

log = logging.getLogger(__name__)


def fill_blank_states_and_years(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Processed rows whose missing years come from the period, and unknown states from the area code.

    Adds ``state_filled`` and ``year_filled``. States that the lookup knows never change; where it
    doesn't know the area code's state either, as for territories, the row stays as it was.
    """
    by_code = bounded_broadcast(
        states.groupBy(F.col("state_fips").alias("_code"))
        .agg(F.min(F.struct("state_abbr", "state_name")).alias("known")),
        STATE_LOOKUP_MAX_ROWS,
    )
    rows = enrich_employment(raw, states, keep_laus_code=True, extra=("period",))
    unknown = F.col("state_full").isNull()
    filled = unknown & F.col("known").isNotNull()
    return (
        rows.join(by_code, unknown & (F.substring("LAUS_code", 3, 2) == F.col("_code")), "left")
        .withColumn("state_filled", filled)
        .withColumn("year_filled", F.col("year").isNull() & F.col("period").isNotNull())
        .withColumn("year", F.coalesce("year", "period"))
        .withColumn("state", F.when(F.col("state_filled"), F.col("known.state_abbr")).otherwise(F.col("state")))
        .withColumn("state_full", F.coalesce("state_full", "known.state_name"))
        .select(*PROCESSED_COLUMNS, "state_filled", "year_filled")
    )


def republish_without_blanks(raw: DataFrame, states: DataFrame, table: str) -> tuple[DataFrame, dict]:
    """Replaces stored table ``table``, partitioned by year; returns it with the counts of the run.

    The counts (``states_filled``, ``years_filled``, ``states_blank``) are taken while the rows
    are written, and logged.
    """
    counts = Observation()
    rows = fill_blank_states_and_years(raw, states).observe(
        counts,
        F.count_if("state_filled").alias("states_filled"),
        F.count_if("year_filled").alias("years_filled"),
        F.count_if(F.col("state_full").isNull()).alias("states_blank"),
    )
    stored = switch_table_as_select(rows.select(*PROCESSED_COLUMNS), table, partition_by=("year",))
    log.warning("blanks of %s: %s", table, counts.get)
    return stored, counts.get


def fill_blank_states_and_years_job(spark: SparkSession, tables: str) -> DataFrame:
    """Republishes the processed table of a data folder without avoidable blanks."""
    suffix = new_run_folder(spark, "filled").rsplit("-", 1)[-1]
    stored, _ = republish_without_blanks(
        read_table(spark, tables, "raw_employment"),
        read_table(spark, tables, "state_codes"),
        f"employment_filled_{suffix}",
    )
    return stored


# The same rule in SQL (DuckDB dialect), for tests.
FILL_BLANK_STATES_AND_YEARS_SQL = ENRICH_EMPLOYMENT_SQL.replace(
    "SELECT r.year,", "SELECT coalesce(r.year, r.period) AS year,"
).replace(
    "p.state, sc.state_name AS state_full",
    "CASE WHEN sc.state_name IS NULL AND k.state_name IS NOT NULL THEN k.state_abbr ELSE p.state END AS state,"
    " coalesce(sc.state_name, k.state_name) AS state_full",
) + "LEFT JOIN state_codes k ON k.state_fips = substr(r.LAUS_code, 3, 2)\n"
