"""Data-quality checks over the raw zone: inconsistent figures, duplicates, year dirt and
unknown state codes. Each check is a filter or a grouped aggregate; none gathers a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpanel.operators.lookup import STATE_LOOKUP_MAX_ROWS, bounded_broadcast
from laborpanel.schemas import MEASURES, RAW_COLUMNS

# Rates are published with one decimal, so a recomputed rate may differ by up to 0.05.
RATE_TOLERANCE = 0.06


def rate_consistency_check(raw: DataFrame, tolerance: float = RATE_TOLERANCE) -> DataFrame:
    """Flags rows whose counts do not add up, whose rate disagrees with the counts, whose
    figures were zero-filled, or with a missing measure. A check involving NULL is false."""
    lf, em, un, rate = (F.col(c) for c in MEASURES)
    false = F.lit(False)
    sum_mismatch = F.coalesce((em + un) != lf, false)
    rate_mismatch = F.coalesce(
        (lf > 0) & (F.abs(rate - (F.lit(100) * un) / F.when(lf > 0, lf)) > tolerance), false
    )
    zero_filled = F.coalesce((lf == 0) & (em == 0) & (un == 0) & (rate == 0), false)
    missing = lf.isNull() | em.isNull() | un.isNull() | rate.isNull()
    flagged = raw.select(
        "LAUS_code",
        "year",
        "period",
        "loaded_at",
        sum_mismatch.alias("sum_mismatch"),
        rate_mismatch.alias("rate_mismatch"),
        zero_filled.alias("zero_filled"),
        missing.alias("missing"),
    )
    return flagged.filter(
        F.col("sum_mismatch") | F.col("rate_mismatch") | F.col("zero_filled") | F.col("missing")
    )


def duplicate_area_years(raw: DataFrame) -> DataFrame:
    """Area-years with more than one row: copies vs. differing versions, periods, load times."""
    return (
        raw.filter(F.col("year").isNotNull())
        .groupBy("LAUS_code", "year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*MEASURES)).alias("versions"),
            F.count_distinct("period").alias("periods"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .filter(F.col("rows") > 1)
    )


def dedupe_exact_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all columns, NULLs equal) with the number of copies.

    Most rows have no copy, so counting them before the shuffle would only fill each task's memory
    with all rows that it reads; they are dealt out first and counted in small parts.
    """
    return raw.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def year_period_mismatch(raw: DataFrame) -> DataFrame:
    """Per loaded period: rows with a blank year, or a year other than the period."""
    y, p = F.col("year"), F.col("period")
    agg = raw.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(y.isNull(), 1)).alias("null_year"),
        F.count(F.when(y.isNotNull() & (y != p), 1)).alias("other_year"),
    )
    return agg.withColumn(
        "mismatch_share", (F.col("null_year") + F.col("other_year")) / F.col("rows")
    )


def unmapped_state_codes(raw: DataFrame, states: DataFrame) -> DataFrame:
    """State codes of the raw zone, as they are, that the state lookup does not know.

    Codes are aggregated first (map-side combined), then the small result is anti-joined.
    """
    per_code = (
        raw.filter(F.col("state_fips").isNotNull())
        .groupBy("state_fips")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("LAUS_code").alias("areas"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )
    known = bounded_broadcast(states.select("state_fips"), STATE_LOOKUP_MAX_ROWS)
    return per_code.join(known, "state_fips", "left_anti")


DEDUPE_EXACT_ROWS_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)}, CAST(count(*) AS BIGINT) AS copies
FROM raw_employment GROUP BY ALL
"""

YEAR_PERIOD_MISMATCH_SQL = """
SELECT period, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_year,
       CAST(count(*) FILTER (WHERE year IS NOT NULL AND year <> period) AS BIGINT) AS other_year,
       (count(*) FILTER (WHERE year IS NULL) + count(*) FILTER (WHERE year IS NOT NULL AND year <> period))
         / count(*) AS mismatch_share
FROM raw_employment GROUP BY period
"""

UNMAPPED_STATE_CODES_SQL = """
SELECT state_fips, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT LAUS_code) AS BIGINT) AS areas,
       min(period) AS first_period, max(period) AS last_period
FROM raw_employment
WHERE state_fips IS NOT NULL AND state_fips NOT IN (SELECT state_fips FROM state_codes)
GROUP BY state_fips
"""

DUPLICATE_AREA_YEARS_SQL = """
SELECT LAUS_code, year, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (labor_force, employed, unemployed, unemployment_rate)) AS BIGINT) AS versions,
       CAST(count(DISTINCT period) AS BIGINT) AS periods,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM raw_employment WHERE year IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

RATE_CONSISTENCY_CHECK_SQL = """
WITH f AS (
  SELECT LAUS_code, year, period, loaded_at,
         coalesce(employed + unemployed <> labor_force, false) AS sum_mismatch,
         coalesce(labor_force > 0 AND abs(unemployment_rate - 100 * unemployed / labor_force) > 0.06, false)
           AS rate_mismatch,
         coalesce(labor_force = 0 AND employed = 0 AND unemployed = 0 AND unemployment_rate = 0, false)
           AS zero_filled,
         (labor_force IS NULL OR employed IS NULL OR unemployed IS NULL OR unemployment_rate IS NULL)
           AS missing
  FROM raw_employment)
SELECT * FROM f WHERE sum_mismatch OR rate_mismatch OR zero_filled OR missing
"""
