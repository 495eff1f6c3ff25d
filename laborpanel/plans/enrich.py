"""Enrichment: the raw zone becomes the processed table served to the dashboard.

Each area title (``'Name, ST'``) is split into county and state, and the state is spelled out
from the state lookup. The plan is a single scan-project stage plus a broadcast hash join against
the lookup (its size is checked first): no shuffle, no Python, whole-stage code generation
end to end, and the row count is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpanel.functions.text import split_field, split_pieces
from laborpanel.operators.lookup import state_names_by_abbr
from laborpanel.schemas import PROCESSED_COLUMNS, PROCESSED_SCHEMA, RAW_CORE_SCHEMA
from laborpanel.sinks.files import write_csv, write_csv_by_value, write_parquet
from laborpanel.sources.csv import scan_csv_typed
from laborpanel.sources.tables import read_table
from laborpanel.storage import new_run_folder

TITLE_SEPARATOR = ", "


def with_area_parts(df: DataFrame, title_col: str = "county_state") -> DataFrame:
    """Adds ``county`` (piece 0 or the whole title) and ``state`` (piece 1 or NULL); nothing is trimmed."""
    return df.withColumn("county", split_field(title_col, 0, TITLE_SEPARATOR)).withColumn(
        "state", split_field(title_col, 1, TITLE_SEPARATOR)
    )


def with_state_full(df: DataFrame, states: DataFrame, state_col: str = "state") -> DataFrame:
    """Adds ``state_full``: the lookup name whose abbreviation equals the state exactly, else NULL."""
    names = state_names_by_abbr(states)
    return df.join(names, df[state_col] == names["_abbr"], "left").drop("_abbr")


def enrich_employment(
    raw: DataFrame, states: DataFrame, keep_laus_code: bool = False, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Raw rows to processed rows: one output row per input row, duplicates kept.

    With ``keep_laus_code`` the area code is kept as the second column; ``extra`` raw columns
    (such as ``period``) are carried along at the end.
    """
    enriched = with_state_full(with_area_parts(raw), states)
    cols = list(PROCESSED_COLUMNS) + list(extra)
    if keep_laus_code:
        cols.insert(1, "LAUS_code")
    return enriched.select(*cols)


def split_area_label(raw: DataFrame, states: DataFrame) -> DataFrame:
    """One row per distinct non-null title: county, state, full state name and piece count."""
    titles = raw.select("county_state").filter(F.col("county_state").isNotNull()).distinct()
    parts = with_state_full(with_area_parts(titles), states)
    return parts.select(
        "county_state",
        "county",
        "state",
        "state_full",
        F.size(split_pieces("county_state", TITLE_SEPARATOR)).cast("int").alias("pieces"),
    )


def enrich_employment_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Reads the raw zone, writes the processed dataset (replacing it) and returns it read back."""
    raw = read_table(spark, tables, "raw_employment")
    states = read_table(spark, tables, "state_codes")
    out = out or new_run_folder(spark, "processed")
    write_parquet(enrich_employment(raw, states), out)
    return spark.read.parquet(out).select(*PROCESSED_COLUMNS)


def enrich_from_csv(
    spark: SparkSession, raw: DataFrame, states: DataFrame, csv_path: str
) -> DataFrame:
    """The notebook route: raw rows through an interchange CSV, read back under a fixed schema."""
    write_csv(raw.select(*RAW_CORE_SCHEMA.fieldNames()), csv_path)
    typed = scan_csv_typed(spark, csv_path, RAW_CORE_SCHEMA)
    return enrich_employment(typed, states, keep_laus_code=True)


def enrich_employment_from_csv_job(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich after a typed CSV round trip, keeping the area code second."""
    raw = read_table(spark, tables, "raw_employment")
    states = read_table(spark, tables, "state_codes")
    return enrich_from_csv(spark, raw, states, new_run_folder(spark, "interchange-csv"))


def write_csv_by_year_job(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the processed table as CSV, one folder per year, and reads every folder back."""
    processed = enrich_employment(
        read_table(spark, tables, "raw_employment"), read_table(spark, tables, "state_codes")
    )
    path = write_csv_by_value(processed, new_run_folder(spark, "csv-by-year"), "year")
    return scan_csv_typed(spark, path, PROCESSED_SCHEMA)


def split_area_label_job(spark: SparkSession, tables: str) -> DataFrame:
    return split_area_label(
        read_table(spark, tables, "raw_employment"), read_table(spark, tables, "state_codes")
    )


# Processed rows in SQL (DuckDB dialect): the split and lookup over ``raw_employment``.
ENRICH_EMPLOYMENT_SQL = """
SELECT r.year, r.fips, r.state_fips, r.county_fips, p.state, sc.state_name AS state_full, p.county,
       r.labor_force, r.employed, r.unemployed, r.unemployment_rate
FROM raw_employment r
CROSS JOIN LATERAL (SELECT string_split(r.county_state, ', ')[1] AS county,
                           string_split(r.county_state, ', ')[2] AS state) p
LEFT JOIN state_codes sc ON sc.state_abbr = p.state
"""

SPLIT_AREA_LABEL_SQL = """
WITH t AS (SELECT DISTINCT county_state FROM raw_employment WHERE county_state IS NOT NULL)
SELECT t.county_state, string_split(t.county_state, ', ')[1] AS county,
       string_split(t.county_state, ', ')[2] AS state, sc.state_name AS state_full,
       CAST(len(string_split(t.county_state, ', ')) AS INTEGER) AS pieces
FROM t LEFT JOIN state_codes sc ON sc.state_abbr = string_split(t.county_state, ', ')[2]
"""

# The processed rows after a CSV round trip: empty text reads back as NULL.
ENRICH_AFTER_CSV_SQL = """
WITH r AS (SELECT year, nullif(LAUS_code, '') AS LAUS_code, nullif(fips, '') AS fips,
                  nullif(state_fips, '') AS state_fips, nullif(county_fips, '') AS county_fips,
                  nullif(county_state, '') AS county_state, labor_force, employed, unemployed,
                  unemployment_rate FROM raw_employment)
SELECT r.year, r.LAUS_code, r.fips, r.state_fips, r.county_fips, p.state, sc.state_name AS state_full,
       p.county, r.labor_force, r.employed, r.unemployed, r.unemployment_rate
FROM r
CROSS JOIN LATERAL (SELECT string_split(r.county_state, ', ')[1] AS county,
                           string_split(r.county_state, ', ')[2] AS state) p
LEFT JOIN state_codes sc ON sc.state_abbr = p.state
"""

# The processed rows written as CSV by year and read back: empty text reads back as NULL.
CSV_BY_YEAR_SQL = """
SELECT year, nullif(fips, '') AS fips, nullif(state_fips, '') AS state_fips,
       nullif(county_fips, '') AS county_fips, nullif(state, '') AS state,
       nullif(state_full, '') AS state_full, nullif(county, '') AS county, labor_force, employed,
       unemployed, unemployment_rate FROM (""" + ENRICH_EMPLOYMENT_SQL + ")"
