"""Dashboard queries over the processed table: filters, dropdown values, histories, previews.

Filters are plain column predicates, so on a year-partitioned table Catalyst prunes partitions and
pushes the rest into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.schemas import PROCESSED_COLUMNS


def filter_state_year(
    processed: DataFrame, states: Sequence[str], years: Sequence[int], state_col: str = "state"
) -> DataFrame:
    """Rows whose state (exact text) and year are among the chosen ones; NULLs never match."""
    return processed.filter(
        F.col(state_col).isin(list(states)) & F.col("year").isin(list(years))
    )


def exclude_blanks(processed: DataFrame, cols: Sequence[str] = ("state", "year")) -> DataFrame:
    """Drops rows where any of ``cols`` is NULL or, for text, the empty string."""
    types = dict(processed.dtypes)
    cond = F.lit(True)
    for c in cols:
        keep = F.col(c).isNotNull()
        if types[c] == "string":
            keep = keep & (F.col(c) != "")
        cond = cond & keep
    return processed.filter(cond)


def facet_values(processed: DataFrame, col: str = "state") -> DataFrame:
    """Distinct values of a dropdown column (NULL included) with their row counts.

    For the state column the full name is carried along (it is a function of the state).
    """
    extra = [F.first("state_full").alias("state_full")] if col == "state" else []
    return processed.groupBy(col).agg(*extra, F.count(F.lit(1)).alias("rows"))


def year_facet_values(processed: DataFrame) -> DataFrame:
    """Distinct years (NULL included) with row counts and rows with a blank state."""
    s = F.col("state")
    return processed.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(s.isNull() | (s == ""), 1)).alias("blank_state"),
    )


def county_history(processed: DataFrame, fips: Sequence[str]) -> DataFrame:
    """Every row of the chosen counties, ordered by county and year (NULL years first)."""
    return processed.filter(F.col("fips").isin(list(fips))).orderBy(
        F.col("fips").asc_nulls_first(), F.col("year").asc_nulls_first()
    )


def preview_rows(processed: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total order (fips, year, county, then every other column).

    ``row_number`` over a global order would pull all rows into one task; instead a top-n
    ``orderBy().limit()`` runs as a per-task top-n followed by a merge of ``n`` rows per task,
    and the rank is numbered on those ``n`` rows only.
    """
    first = ["fips", "year", "county"]
    order_cols = first + [c for c in PROCESSED_COLUMNS if c not in first]
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    top = processed.select(*PROCESSED_COLUMNS).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *PROCESSED_COLUMNS)


FILTER_STATE_YEAR_SQL_TEMPLATE = """
SELECT * FROM {src}
WHERE state IN (SELECT state_abbr FROM state_codes
                WHERE state_fips = (SELECT min(state_fips) FROM state_codes)
                   OR state_fips = (SELECT max(state_fips) FROM state_codes))
  AND year IN (2005, 2006, 2017)
"""

EXCLUDE_BLANKS_SQL_TEMPLATE = """
SELECT * FROM {src} WHERE year IS NOT NULL AND state IS NOT NULL AND state <> ''
"""

FACET_VALUES_SQL_TEMPLATE = """
SELECT state, any_value(state_full) AS state_full, CAST(count(*) AS BIGINT) AS rows FROM {src} GROUP BY state
"""

YEAR_FACET_VALUES_SQL_TEMPLATE = """
SELECT year, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE state IS NULL OR state = '') AS BIGINT) AS blank_state
FROM {src} GROUP BY year
"""

COUNTY_HISTORY_SQL_TEMPLATE = """
SELECT * FROM {src}
WHERE fips IN (SELECT min(state_fips) || c FROM state_codes, (VALUES ('001'), ('003'), ('005')) t(c) GROUP BY c)
ORDER BY fips NULLS FIRST, year NULLS FIRST
"""

PREVIEW_ROWS_SQL_TEMPLATE = """
SELECT CAST(row_number() OVER (ORDER BY fips NULLS FIRST, year NULLS FIRST, county NULLS FIRST,
            state_fips NULLS FIRST, county_fips NULLS FIRST, state NULLS FIRST, state_full NULLS FIRST,
            labor_force NULLS FIRST, employed NULLS FIRST, unemployed NULLS FIRST,
            unemployment_rate NULLS FIRST) AS INTEGER) AS rank, *
FROM {src}
ORDER BY rank LIMIT 20
"""
