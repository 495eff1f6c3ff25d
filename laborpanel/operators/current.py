"""Current rows: one row per area and year, the latest load winning.

The raw zone keeps every load, so an area-year can appear several times: reloaded workbooks,
the same year under two periods, exact copies. Most analytics read only the *current* row of
each ``(LAUS_code, year)``: the latest ``loaded_at``, then the highest ``period``, then the lowest
by each remaining column in table order with NULLs first, which makes the choice deterministic.

Plan: a ``row_number() = 1`` filter over a window partitioned by the key. Spark plans the filter as
a partial window-group limit before the shuffle, so each task ships at most one row per key
(map-side dedupe) and the shuffle is on a fine-grained key that no hot state can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.schemas import RAW_COLUMNS

KEY = ["LAUS_code", "year"]

# Tie-breaking columns after loaded_at and period, in table order.
TIE_BREAK = [
    "state_fips",
    "county_fips",
    "county_state",
    "labor_force",
    "employed",
    "unemployed",
    "unemployment_rate",
    "fips",
    "source_file",
]


def current_rows(raw: DataFrame) -> DataFrame:
    """One row per ``(LAUS_code, year)`` with a non-null year; all columns unchanged."""
    order = [F.col("loaded_at").desc_nulls_last(), F.col("period").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in TIE_BREAK
    ]
    w = Window.partitionBy(*KEY).orderBy(*order)
    ranked = raw.filter(F.col("year").isNotNull()).withColumn("_rn", F.row_number().over(w))
    return ranked.filter(F.col("_rn") == 1).select(*RAW_COLUMNS)


def town_rows(df: DataFrame) -> DataFrame:
    """Rows of towns (codes starting 'CT'); counties would double count their towns."""
    return df.filter(F.col("LAUS_code").startswith("CT"))


# The same rule in SQL, as a CTE body over a ``raw_employment`` view.
CURRENT_ROWS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY LAUS_code, year
    ORDER BY loaded_at DESC NULLS LAST, period DESC NULLS LAST,
             state_fips ASC NULLS FIRST, county_fips ASC NULLS FIRST,
             county_state ASC NULLS FIRST, labor_force ASC NULLS FIRST,
             employed ASC NULLS FIRST, unemployed ASC NULLS FIRST,
             unemployment_rate ASC NULLS FIRST, fips ASC NULLS FIRST,
             source_file ASC NULLS FIRST) AS _rn
  FROM raw_employment WHERE year IS NOT NULL
) WHERE _rn = 1
"""
