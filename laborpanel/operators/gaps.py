"""Unbroken yearly series: years without usable figures are estimated from their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.operators.current import CURRENT_ROWS_SQL, current_rows
from laborpanel.schemas import COUNTS, MEASURES

FIRST_YEAR, LAST_YEAR = 1990, 2021


def complete_area_series(raw: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """One row per area and year from the area's first usable year to its last.

    A year is usable if it has all four measures and they aren't all 0, which is how a missing
    value was loaded. In other years, ``estimated`` ones, each count lies on the straight line
    between the nearest usable years, and the rate follows from the counts. Areas without a
    usable year are left out.

    Every usable row brings forth the years up to the next one, so no calendar of areas and years
    is joined.
    """
    usable = current_rows(raw).where(
        F.col("year").between(first, last)
        & F.concat(*MEASURES).isNotNull()
        & (F.greatest(*[F.abs(c) for c in MEASURES]) != 0)
    )
    series = Window.partitionBy("LAUS_code").orderBy("year")
    spans = usable.select("LAUS_code", "year", *MEASURES, F.lead(F.struct("year", *COUNTS)).over(series).alias("next"))
    years = spans.withColumnRenamed("year", "since").withColumn(
        "year", F.explode(F.sequence("since", F.coalesce(F.col("next.year") - 1, "since")))
    )
    estimated = F.col("year") != F.col("since")
    share = (F.col("year") - F.col("since")) / (F.col("next.year") - F.col("since"))
    counts = [
        F.when(estimated, F.col(c) + (F.col(f"next.{c}") - F.col(c)) * share).otherwise(F.col(c)).cast("double").alias(c)
        for c in COUNTS
    ]
    filled = years.select("LAUS_code", "year", *counts, F.col("unemployment_rate").alias("own"), estimated.alias("estimated"))
    rate = F.when(F.col("labor_force") != 0, F.lit(100) * F.col("unemployed") / F.col("labor_force"))
    return filled.select(
        "LAUS_code",
        "year",
        *COUNTS,
        F.when(F.col("estimated"), rate).otherwise(F.col("own")).alias("unemployment_rate"),
        "estimated",
    )


# The same rule in SQL (DuckDB dialect), for tests.
COMPLETE_AREA_SERIES_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
u AS (SELECT * FROM cur WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}
        AND labor_force IS NOT NULL AND employed IS NOT NULL AND unemployed IS NOT NULL
        AND unemployment_rate IS NOT NULL
        AND NOT (labor_force = 0 AND employed = 0 AND unemployed = 0 AND unemployment_rate = 0)),
s AS (SELECT LAUS_code, CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM u GROUP BY LAUS_code),
b AS (SELECT s.*, (SELECT max(year) FROM u WHERE u.LAUS_code = s.LAUS_code AND u.year <= s.year) AS y0,
             (SELECT min(year) FROM u WHERE u.LAUS_code = s.LAUS_code AND u.year >= s.year) AS y1 FROM s),
e AS (SELECT b.LAUS_code, b.year, y0 <> y1 AS estimated, p.unemployment_rate AS own,
             CASE WHEN y0 = y1 THEN 0 ELSE (b.year - y0) / (y1 - y0) END AS w,
             p.labor_force * (1 - w) + n.labor_force * w AS labor_force,
             p.employed * (1 - w) + n.employed * w AS employed,
             p.unemployed * (1 - w) + n.unemployed * w AS unemployed
      FROM b JOIN u p ON p.LAUS_code = b.LAUS_code AND p.year = y0
      JOIN u n ON n.LAUS_code = b.LAUS_code AND n.year = y1)
SELECT LAUS_code, year, labor_force, employed, unemployed,
       CASE WHEN NOT estimated THEN own WHEN labor_force <> 0 THEN 100 * unemployed / labor_force END
         AS unemployment_rate, estimated
FROM e
"""
