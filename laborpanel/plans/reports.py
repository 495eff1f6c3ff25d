"""Report jobs: each reads the tables of a data folder and returns one report as a DataFrame.

These are thin bindings of the operators to the named tables (``raw_employment``,
``state_codes``, ``sheet_rows``, ``landing_log``, ``load_runs``); the work is all in the
operators. Nothing is collected: the caller decides whether to show, write or collect.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpanel.operators import (
    gaps,
    grid,
    history,
    loads,
    outlook,
    quality,
    quantiles,
    rollups,
    serving,
    series,
    similar,
)
from laborpanel.operators.current import current_rows
from laborpanel.plans.enrich import enrich_employment
from laborpanel.sinks.files import write_parquet
from laborpanel.sources.manifest import period_manifest, period_status
from laborpanel.sources.tables import read_table
from laborpanel.storage import new_run_folder

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_employment")


def _states(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "state_codes")


def _processed(spark: SparkSession, tables: str) -> DataFrame:
    return enrich_employment(_raw(spark, tables), _states(spark, tables))


# --- county job markets and unbroken series


def county_downturn_recovery_job(spark: SparkSession, tables: str) -> DataFrame:
    return outlook.county_downturn_recovery(_raw(spark, tables))


def forecast_county_rates_job(spark: SparkSession, tables: str) -> DataFrame:
    return outlook.forecast_county_rates(_raw(spark, tables))


def complete_area_series_job(spark: SparkSession, tables: str) -> DataFrame:
    return gaps.complete_area_series(_raw(spark, tables))


# --- rollups


def state_year_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    return rollups.state_year_totals(_raw(spark, tables), _states(spark, tables))


def national_year_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    return rollups.national_year_totals(_raw(spark, tables))


def county_year_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    return rollups.county_year_totals(_raw(spark, tables))


def state_share_of_unemployed_job(spark: SparkSession, tables: str) -> DataFrame:
    return rollups.state_share_of_unemployed(_raw(spark, tables))


def county_rate_vs_state_job(spark: SparkSession, tables: str) -> DataFrame:
    return rollups.county_rate_vs_state(_raw(spark, tables))


def state_rank_by_year_job(spark: SparkSession, tables: str) -> DataFrame:
    return rollups.state_rank_by_year(_raw(spark, tables), _states(spark, tables))


def state_area_counts_by_year_job(spark: SparkSession, tables: str) -> DataFrame:
    return rollups.state_area_counts_by_year(_raw(spark, tables))


def rate_histogram_by_year_job(spark: SparkSession, tables: str) -> DataFrame:
    return rollups.rate_histogram_by_year(_raw(spark, tables))


def fastest_growing_counties_job(spark: SparkSession, tables: str) -> DataFrame:
    return rollups.fastest_growing_counties(_raw(spark, tables))


def county_rate_matrix_job(spark: SparkSession, tables: str) -> DataFrame:
    return rollups.county_rate_matrix(_raw(spark, tables))


def county_rate_anomalies_job(spark: SparkSession, tables: str) -> DataFrame:
    return rollups.county_rate_anomalies(_raw(spark, tables))


# --- series


def rolling_three_year_rate_job(spark: SparkSession, tables: str) -> DataFrame:
    return series.rolling_three_year_rate(_raw(spark, tables))


def area_year_over_year_job(spark: SparkSession, tables: str) -> DataFrame:
    return series.area_year_over_year(_raw(spark, tables))


def peak_rate_year_per_area_job(spark: SparkSession, tables: str) -> DataFrame:
    return series.peak_rate_year_per_area(_raw(spark, tables))


def rate_trend_per_area_job(spark: SparkSession, tables: str) -> DataFrame:
    return series.rate_trend_per_area(_raw(spark, tables))


def longest_high_unemployment_streak_job(spark: SparkSession, tables: str) -> DataFrame:
    return series.longest_high_unemployment_streak(_raw(spark, tables))


def top_rate_areas_per_year_job(spark: SparkSession, tables: str) -> DataFrame:
    return series.top_rate_areas_per_year(_raw(spark, tables))


def series_gaps_job(spark: SparkSession, tables: str) -> DataFrame:
    return series.series_gaps(_raw(spark, tables))


def areas_entering_leaving_job(spark: SparkSession, tables: str) -> DataFrame:
    return series.areas_entering_leaving(_raw(spark, tables))


# --- distributions


def rate_quartiles_by_state_year_job(spark: SparkSession, tables: str) -> DataFrame:
    return quantiles.rate_quartiles_by_state_year(_raw(spark, tables))


def approx_rate_quantiles_by_state_year_job(spark: SparkSession, tables: str) -> DataFrame:
    return quantiles.approx_rate_quantiles_by_state_year(_raw(spark, tables))


def approx_distinct_areas_by_state_job(spark: SparkSession, tables: str) -> DataFrame:
    return quantiles.approx_distinct_areas_by_state(_raw(spark, tables))


# --- quality


def rate_consistency_check_job(spark: SparkSession, tables: str) -> DataFrame:
    return quality.rate_consistency_check(_raw(spark, tables))


def duplicate_area_years_job(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_area_years(_raw(spark, tables))


def dedupe_exact_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    return quality.dedupe_exact_rows(_raw(spark, tables))


def year_period_mismatch_job(spark: SparkSession, tables: str) -> DataFrame:
    return quality.year_period_mismatch(_raw(spark, tables))


def unmapped_state_codes_job(spark: SparkSession, tables: str) -> DataFrame:
    return quality.unmapped_state_codes(_raw(spark, tables), _states(spark, tables))


def latest_revision_per_area_year_job(spark: SparkSession, tables: str) -> DataFrame:
    """Current rows, written as the deduplicated table and returned read back."""
    path = write_parquet(
        current_rows(_raw(spark, tables)), f"{new_run_folder(spark, 'current')}/raw_current"
    )
    return spark.read.parquet(path)


# --- loads


def load_run_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    return loads.load_run_summary(read_table(spark, tables, "load_runs"))


def resume_interrupted_loads_job(spark: SparkSession, tables: str) -> DataFrame:
    return loads.resume_interrupted_loads(read_table(spark, tables, "load_runs"))


def landed_not_loaded_job(spark: SparkSession, tables: str) -> DataFrame:
    return loads.landed_not_loaded(
        read_table(spark, tables, "landing_log"), read_table(spark, tables, "load_runs")
    )


def load_row_reconciliation_job(spark: SparkSession, tables: str) -> DataFrame:
    return loads.load_row_reconciliation(
        read_table(spark, tables, "load_runs"), _raw(spark, tables)
    )


def filter_source_format_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tags landed files; the skipped ones are written to a report folder and logged."""
    tagged = loads.filter_source_format(read_table(spark, tables, "landing_log"))
    path = write_parquet(
        tagged.filter(~F.col("accepted")).select("file", "last_landed_at"),
        f"{new_run_folder(spark, 'landing')}/skipped_files",
    )
    log.warning("landed files skipped for their format are listed in %s", path)
    return tagged


# --- grids


def trim_sheet_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    return grid.trim_rows(read_table(spark, tables, "sheet_rows"), 5, 3)


def promote_header_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every workbook's data rows under the column names of its own header."""
    sheets = read_table(spark, tables, "sheet_rows")
    data = grid.trim_rows(sheets, 5, 3)
    return grid.promote_header(data.unionByName(sheets.where("row_no = 0")))


def replace_sentinel_job(spark: SparkSession, tables: str) -> DataFrame:
    trimmed = grid.trim_rows(read_table(spark, tables, "sheet_rows"), 5, 3)
    return grid.replace_sentinel(trimmed)


def header_conformance_job(spark: SparkSession, tables: str) -> DataFrame:
    return grid.header_conformance(read_table(spark, tables, "sheet_rows"))


def sheet_file_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    return grid.sheet_file_profile(read_table(spark, tables, "sheet_rows"))


# --- dashboard


def _extreme_state_abbrs(states: DataFrame) -> list[str]:
    """Abbreviations of the states with the smallest and the largest code (two rows)."""
    lo = states.orderBy(F.col("state_fips").asc()).select("state_abbr").limit(1).collect()
    hi = states.orderBy(F.col("state_fips").desc()).select("state_abbr").limit(1).collect()
    return [r["state_abbr"] for r in lo + hi]


def filter_state_year_job(spark: SparkSession, tables: str) -> DataFrame:
    chosen = _extreme_state_abbrs(_states(spark, tables))
    return serving.filter_state_year(_processed(spark, tables), chosen, [2005, 2006, 2017])


def exclude_blanks_job(spark: SparkSession, tables: str) -> DataFrame:
    return serving.exclude_blanks(_processed(spark, tables))


def facet_values_job(spark: SparkSession, tables: str) -> DataFrame:
    return serving.facet_values(_processed(spark, tables), "state")


def year_facet_values_job(spark: SparkSession, tables: str) -> DataFrame:
    return serving.year_facet_values(_processed(spark, tables))


def county_history_job(spark: SparkSession, tables: str) -> DataFrame:
    first = (
        _states(spark, tables).select(F.min("state_fips").alias("s")).collect()[0]["s"]
    )
    chosen = [f"{first}{c}" for c in ("001", "003", "005")]
    return serving.county_history(_processed(spark, tables), chosen)


def preview_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    return serving.preview_rows(_processed(spark, tables), 20)


# --- history


def published_figure_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the table of all versions of all figures and reads it back."""
    versions = history.published_figure_history(_raw(spark, tables))
    return spark.read.parquet(write_parquet(versions, new_run_folder(spark, "figure-history")))


def area_directory_job(spark: SparkSession, tables: str) -> DataFrame:
    return history.area_directory(_raw(spark, tables), _states(spark, tables))


def state_year_totals_by_period_job(spark: SparkSession, tables: str) -> DataFrame:
    return history.state_year_totals_by_period(_raw(spark, tables), _states(spark, tables))


def similar_counties_job(spark: SparkSession, tables: str) -> DataFrame:
    return similar.similar_counties(_raw(spark, tables))


def period_manifest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every expected year with its file names and whether it is loaded, landed or absent."""
    landing = read_table(spark, tables, "landing_log")
    return period_status(period_manifest(spark), landing, read_table(spark, tables, "load_runs"))
