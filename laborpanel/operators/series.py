"""Per-area yearly series: moving averages, changes, peaks, trends, streaks, gaps, churn.

Windows here are partitioned by area (``LAUS_code``): one area holds at most one row per year, so
no partition can grow with the data. Per-year rankings use rank filters, which Spark executes as a
partial top-k before the shuffle, so a year's candidates are never gathered into one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.operators.current import CURRENT_ROWS_SQL, current_rows, town_rows
from laborpanel.operators.rollups import national_year_totals

RATE = "unemployment_rate"


def rolling_three_year_rate(raw: DataFrame, span: int = 3) -> DataFrame:
    """Mean of the area's non-null rates over years ``[year - span + 1, year]``.

    Missing years are simply absent; ``years_used`` counts the rates averaged.
    """
    cur = current_rows(raw)
    w = Window.partitionBy("LAUS_code").orderBy("year").rangeBetween(-(span - 1), 0)
    return cur.select(
        "LAUS_code",
        "year",
        F.avg(RATE).over(w).alias("avg_rate_3y"),
        F.count(RATE).over(w).cast("int").alias("years_used"),
    )


def area_year_over_year(raw: DataFrame) -> DataFrame:
    """Change of rate and labour force against the area's previous year, when that year exists."""
    cur = current_rows(raw)
    w = Window.partitionBy("LAUS_code").orderBy("year")
    prev = cur.select(
        "LAUS_code",
        "year",
        RATE,
        "labor_force",
        F.lag("year").over(w).alias("prev_year"),
        F.lag(RATE).over(w).alias("prev_rate"),
        F.lag("labor_force").over(w).alias("prev_lf"),
    ).filter(F.col("prev_year") == F.col("year") - 1)
    change = F.col("labor_force") - F.col("prev_lf")
    return prev.select(
        "LAUS_code",
        "year",
        RATE,
        (F.col(RATE) - F.col("prev_rate")).alias("rate_change"),
        change.alias("labor_force_change"),
        F.when(F.col("prev_lf") != 0, (F.lit(100) * change) / F.col("prev_lf"))
        .cast("double")
        .alias("labor_force_pct"),
    )


def peak_rate_year_per_area(raw: DataFrame) -> DataFrame:
    """Each area's highest rate and the earliest year it reached it."""
    cur = current_rows(raw).filter(F.col(RATE).isNotNull())
    agg = cur.groupBy("LAUS_code").agg(
        F.max(F.struct(F.col(RATE).alias("r"), (-F.col("year")).alias("neg_year"))).alias("p"),
        F.count(F.lit(1)).alias("years"),
    )
    return agg.select(
        "LAUS_code",
        F.col("p.r").alias("peak_rate"),
        (-F.col("p.neg_year")).cast("int").alias("peak_year"),
        "years",
    )


def rate_trend_per_area(raw: DataFrame, min_points: int = 3) -> DataFrame:
    """Ordinary least-squares slope of rate on year (points per year) for areas with enough years."""
    cur = current_rows(raw).filter(F.col(RATE).isNotNull())
    agg = cur.groupBy("LAUS_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(RATE).alias("mean_rate"),
        F.regr_slope(F.col(RATE), F.col("year").cast("double")).alias("slope"),
    )
    return agg.filter(F.col("n") >= min_points)


def longest_high_unemployment_streak(raw: DataFrame) -> DataFrame:
    """Each town's longest run of consecutive years with a rate above the national rate.

    A gaps-and-islands pattern: within an area, ``year - row_number()`` is constant along a run of
    consecutive high years. The national table has one row per year; adaptive execution
    broadcasts it at run time.
    """
    nat = national_year_totals(raw).select("year", F.col(RATE).alias("national_rate"))
    towns = town_rows(current_rows(raw)).select("LAUS_code", "year", RATE)
    high = towns.join(nat, "year").filter(F.col(RATE) > F.col("national_rate"))
    w = Window.partitionBy("LAUS_code").orderBy("year")
    islands = high.withColumn("island", F.col("year") - F.row_number().over(w))
    runs = islands.groupBy("LAUS_code", "island").agg(
        F.count(F.lit(1)).alias("len"), F.min("year").alias("start")
    )
    best = runs.groupBy("LAUS_code").agg(
        F.max(F.struct(F.col("len"), (-F.col("start")).alias("neg_start"))).alias("b"),
        F.sum("len").alias("high_years"),
    )
    return best.select(
        "LAUS_code",
        F.col("b.len").cast("int").alias("streak_years"),
        (-F.col("b.neg_start")).cast("int").alias("streak_start"),
        F.col("high_years").cast("int").alias("high_years"),
    )


def top_rate_areas_per_year(raw: DataFrame, top: int = 10, min_labor_force: int = 1000) -> DataFrame:
    """Per year, towns of at least ``min_labor_force`` with the highest rates; ties all kept."""
    cand = town_rows(current_rows(raw)).filter(
        (F.col("labor_force") >= min_labor_force) & F.col(RATE).isNotNull()
    )
    w = Window.partitionBy("year").orderBy(F.col(RATE).desc())
    ranked = cand.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= top)
    return ranked.select(
        "year",
        "LAUS_code",
        F.col("rank").cast("int").alias("rank"),
        "county_state",
        "labor_force",
        RATE,
    )


def series_gaps(raw: DataFrame) -> DataFrame:
    """Areas whose yearly series has holes between their first and last reported year."""
    years = raw.filter(F.col("year").isNotNull()).groupBy("LAUS_code").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.collect_set("year").alias("_years"),
    )
    missing = F.array_except(F.sequence("first_year", "last_year"), F.col("_years"))
    out = years.select(
        "LAUS_code",
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
        F.array_sort(missing).alias("missing_years"),
    )
    return out.filter(F.size("missing_years") > 0).select(
        "LAUS_code",
        "first_year",
        "last_year",
        F.size("missing_years").cast("int").alias("gaps"),
        "missing_years",
    )


def areas_entering_leaving(raw: DataFrame) -> DataFrame:
    """Per year: areas reporting at all, for the first time, and for the last time."""
    area_years = raw.filter(F.col("year").isNotNull()).select("LAUS_code", "year").distinct()
    w = Window.partitionBy("LAUS_code")
    spans = area_years.withColumn("first", F.min("year").over(w)).withColumn(
        "last", F.max("year").over(w)
    )
    return spans.groupBy("year").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("year") == F.col("first"), 1)).alias("entering"),
        F.count(F.when(F.col("year") == F.col("last"), 1)).alias("leaving"),
    )


# ---------------------------------------------------------------- the same rules in SQL (DuckDB dialect), for tests

_CURRENT = f"WITH cur AS ({CURRENT_ROWS_SQL})"

ROLLING_THREE_YEAR_RATE_SQL = f"""{_CURRENT}
SELECT LAUS_code, year,
       avg(unemployment_rate) OVER w AS avg_rate_3y,
       CAST(count(unemployment_rate) OVER w AS INTEGER) AS years_used
FROM cur
WINDOW w AS (PARTITION BY LAUS_code ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

AREA_YEAR_OVER_YEAR_SQL = f"""{_CURRENT}
SELECT a.LAUS_code, a.year, a.unemployment_rate,
       a.unemployment_rate - b.unemployment_rate AS rate_change,
       a.labor_force - b.labor_force AS labor_force_change,
       CASE WHEN b.labor_force <> 0 THEN 100 * (a.labor_force - b.labor_force) / b.labor_force END
         AS labor_force_pct
FROM cur a JOIN cur b ON a.LAUS_code = b.LAUS_code AND b.year = a.year - 1
"""

PEAK_RATE_YEAR_PER_AREA_SQL = f"""{_CURRENT},
r AS (SELECT * FROM cur WHERE unemployment_rate IS NOT NULL)
SELECT LAUS_code, max(unemployment_rate) AS peak_rate,
       CAST(arg_min(year, (-unemployment_rate, year)) AS INTEGER) AS peak_year,
       CAST(count(*) AS BIGINT) AS years
FROM r GROUP BY LAUS_code
"""

RATE_TREND_PER_AREA_SQL = f"""{_CURRENT},
r AS (SELECT LAUS_code, CAST(year AS DOUBLE) AS x, unemployment_rate AS y FROM cur
      WHERE unemployment_rate IS NOT NULL),
m AS (SELECT LAUS_code, count(*) AS n, avg(x) AS mx, avg(y) AS my FROM r GROUP BY 1)
SELECT r.LAUS_code, CAST(m.n AS BIGINT) AS n, m.my AS mean_rate,
       sum((x - mx) * (y - my)) / sum((x - mx) * (x - mx)) AS slope
FROM r JOIN m USING (LAUS_code) WHERE m.n >= 3 GROUP BY r.LAUS_code, m.n, m.my
"""

LONGEST_HIGH_UNEMPLOYMENT_STREAK_SQL = f"""{_CURRENT},
t AS (SELECT * FROM cur WHERE LAUS_code LIKE 'CT%'),
nat AS (SELECT year, CASE WHEN sum(labor_force) <> 0 THEN 100 * sum(unemployed) / sum(labor_force) END AS nr
        FROM t GROUP BY year),
h AS (SELECT t.LAUS_code, t.year FROM t JOIN nat USING (year) WHERE t.unemployment_rate > nat.nr),
i AS (SELECT LAUS_code, year, year - row_number() OVER (PARTITION BY LAUS_code ORDER BY year) AS g FROM h),
runs AS (SELECT LAUS_code, g, count(*) AS len, min(year) AS start FROM i GROUP BY 1, 2)
SELECT LAUS_code, CAST(max(len) AS INTEGER) AS streak_years,
       CAST(arg_min(start, (-len, start)) AS INTEGER) AS streak_start,
       CAST(sum(len) AS INTEGER) AS high_years
FROM runs GROUP BY LAUS_code
"""

TOP_RATE_AREAS_PER_YEAR_SQL = f"""{_CURRENT},
c AS (SELECT * FROM cur WHERE LAUS_code LIKE 'CT%' AND labor_force >= 1000
      AND unemployment_rate IS NOT NULL),
r AS (SELECT year, LAUS_code,
             CAST(rank() OVER (PARTITION BY year ORDER BY unemployment_rate DESC) AS INTEGER) AS rank,
             county_state, labor_force, unemployment_rate FROM c)
SELECT * FROM r WHERE rank <= 10
"""

SERIES_GAPS_SQL = """
WITH ay AS (SELECT DISTINCT LAUS_code, year FROM raw_employment WHERE year IS NOT NULL),
span AS (SELECT LAUS_code, min(year) AS f, max(year) AS l FROM ay GROUP BY 1),
allyears AS (SELECT LAUS_code, f, l, unnest(range(f, l + 1)) AS y FROM span),
miss AS (SELECT a.LAUS_code, a.f, a.l, a.y FROM allyears a
         LEFT JOIN ay ON ay.LAUS_code = a.LAUS_code AND ay.year = a.y WHERE ay.year IS NULL)
SELECT LAUS_code, CAST(f AS INTEGER) AS first_year, CAST(l AS INTEGER) AS last_year,
       CAST(count(*) AS INTEGER) AS gaps, list(CAST(y AS INTEGER) ORDER BY y) AS missing_years
FROM miss GROUP BY LAUS_code, f, l
"""

AREAS_ENTERING_LEAVING_SQL = """
WITH ay AS (SELECT DISTINCT LAUS_code, year FROM raw_employment WHERE year IS NOT NULL),
span AS (SELECT LAUS_code, min(year) AS f, max(year) AS l FROM ay GROUP BY 1)
SELECT year, CAST(count(*) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE year = f) AS BIGINT) AS entering,
       CAST(count(*) FILTER (WHERE year = l) AS BIGINT) AS leaving
FROM ay JOIN span USING (LAUS_code) GROUP BY year
"""
