"""Rollups of town figures to counties, states and the nation, with recomputed rates.

Towns (codes starting 'CT') partition the country, so summing their current rows gives county,
state and national figures without double counting. Every rollup is a grouped aggregate that Spark
combines map-side before the shuffle, so a state holding a large share of all rows costs one
partial-aggregate row per task, not a hot reducer. Rates are recomputed from the sums:
``100 * unemployed / labor_force``, NULL when the labour force is NULL or 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.functions.text import pad_state_code
from laborpanel.operators.current import CURRENT_ROWS_SQL, current_rows, town_rows
from laborpanel.operators.lookup import state_names_by_code


def recomputed_rate(unemployed="unemployed", labor_force="labor_force") -> Column:
    """``100 * unemployed / labor_force``; NULL when the labour force is NULL or 0."""
    u = F.col(unemployed) if isinstance(unemployed, str) else unemployed
    lf = F.col(labor_force) if isinstance(labor_force, str) else labor_force
    return F.when(lf != 0, (F.lit(100) * u) / lf).cast("double")


def _sums(count_name: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias(count_name),
        F.sum("labor_force").alias("labor_force"),
        F.sum("employed").alias("employed"),
        F.sum("unemployed").alias("unemployed"),
    ]


def current_towns(raw: DataFrame) -> DataFrame:
    """Current town rows with a padded two-character state code in ``s``."""
    return town_rows(current_rows(raw)).withColumn("s", pad_state_code("state_fips"))


def state_year_totals(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Labour force, employment, unemployment and rate per state and year, from town rows."""
    agg = current_towns(raw).groupBy("s", "year").agg(*_sums("areas"))
    names = state_names_by_code(states)
    joined = agg.join(names, agg["s"] == names["_code"], "left")
    return joined.select(
        F.col("s").alias("state_fips"),
        "year",
        "state_name",
        "areas",
        "labor_force",
        "employed",
        "unemployed",
        recomputed_rate().alias("unemployment_rate"),
    )


def national_year_totals(raw: DataFrame) -> DataFrame:
    """National figures per year from town rows; territories count like states."""
    agg = town_rows(current_rows(raw)).groupBy("year").agg(*_sums("areas"))
    return agg.select(
        "year",
        "areas",
        "labor_force",
        "employed",
        "unemployed",
        recomputed_rate().alias("unemployment_rate"),
    )


def county_year_totals(raw: DataFrame) -> DataFrame:
    """Town figures summed to their county (``fips`` as text) per year, with the rate."""
    towns = town_rows(current_rows(raw)).filter(F.col("fips").isNotNull())
    agg = towns.groupBy("fips", "year").agg(*_sums("towns"))
    return agg.select(
        "fips",
        "year",
        "towns",
        "labor_force",
        "employed",
        "unemployed",
        recomputed_rate().alias("unemployment_rate"),
    )


def state_share_of_unemployed(raw: DataFrame) -> DataFrame:
    """Each state's share (percent) of the year's unemployed persons; shares add up to 100.

    The year total is a window sum over the already aggregated (state, year) rows, which are
    few per year, so it needs no second pass over the town rows.
    """
    agg = current_towns(raw).groupBy("s", "year").agg(F.sum("unemployed").alias("unemployed"))
    total = F.sum("unemployed").over(Window.partitionBy("year"))
    return agg.select(
        F.col("s").alias("state_fips"),
        "year",
        "unemployed",
        F.when(total != 0, (F.lit(100) * F.col("unemployed")) / total)
        .cast("double")
        .alias("share"),
    )


def county_rate_vs_state(raw: DataFrame) -> DataFrame:
    """Gap between each county's town-based rate and its state's rate, per year.

    County sums are computed once; state sums are window sums over the county rows of the same
    state and year (a sum of sums equals the sum over towns, NULLs ignored).
    """
    towns = current_towns(raw).filter(
        F.col("state_fips").isNotNull() & F.col("county_fips").isNotNull()
    )
    county = towns.groupBy("s", "county_fips", "year").agg(
        F.sum("unemployed").alias("u"), F.sum("labor_force").alias("lf")
    )
    w = Window.partitionBy("s", "year")
    with_state = county.withColumn("su", F.sum("u").over(w)).withColumn(
        "slf", F.sum("lf").over(w)
    )
    county_rate = recomputed_rate("u", "lf")
    state_rate = recomputed_rate("su", "slf")
    return with_state.select(
        F.col("s").alias("state_fips"),
        "county_fips",
        "year",
        county_rate.alias("county_rate"),
        state_rate.alias("state_rate"),
        (county_rate - state_rate).alias("gap"),
    )


def state_rank_by_year(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Dense rank of states per year by recomputed rate, worst (highest) first."""
    totals = state_year_totals(raw, states).filter(
        F.col("unemployment_rate").isNotNull() & F.col("state_fips").isNotNull()
    )
    w = Window.partitionBy("year").orderBy(F.col("unemployment_rate").desc())
    return totals.select(
        "year", "state_fips", "unemployment_rate", F.dense_rank().over(w).cast("int").alias("rank")
    )


def state_area_counts_by_year(raw: DataFrame) -> DataFrame:
    """Distinct reporting towns and counties, and all rows, per padded state code and year.

    Distinct counts are taken in two grouped steps (first per area, then per state and year), both
    combined map-side, instead of gathering each state's codes in one place.
    """
    rows = raw.filter(F.col("year").isNotNull()).withColumn("s", pad_state_code("state_fips"))
    per_area = rows.groupBy("s", "year", "LAUS_code").agg(F.count(F.lit(1)).alias("n"))
    code = F.col("LAUS_code")
    return per_area.groupBy("s", "year").agg(
        F.count(F.when(code.startswith("CT"), 1)).alias("towns"),
        F.count(F.when(code.startswith("CN"), 1)).alias("counties"),
        F.sum("n").alias("rows"),
    ).withColumnRenamed("s", "state_fips")


def rate_histogram_by_year(raw: DataFrame, top_bin: int = 20) -> DataFrame:
    """Current town rates per year in one-point bins; rates of ``top_bin`` or more share the top bin."""
    towns = town_rows(current_rows(raw)).filter(F.col("unemployment_rate").isNotNull())
    b = F.least(F.floor("unemployment_rate"), F.lit(top_bin)).cast("int")
    return towns.groupBy("year", b.alias("bin")).agg(F.count(F.lit(1)).alias("areas"))


def fastest_growing_counties(
    raw: DataFrame, first_year: int = 1990, last_year: int = 2017, top: int = 5
) -> DataFrame:
    """Per state, the counties whose town labour force grew most between two years.

    ``rank`` is 1 + the number of the state's counties with strictly higher growth, and ranks up
    to ``top`` are kept, so ties at the boundary all appear.
    """
    county = county_year_totals(raw).filter(F.col("year").isin(first_year, last_year))
    lf = F.col("labor_force")
    wide = county.groupBy("fips").agg(
        F.max(F.when(F.col("year") == first_year, lf)).alias("lf0"),
        F.max(F.when(F.col("year") == last_year, lf)).alias("lf1"),
    )
    grown = wide.filter((F.col("lf0") > 0) & (F.col("lf1") > 0)).select(
        F.substring("fips", 1, 2).alias("state_fips"),
        "fips",
        F.col("lf0").alias(f"labor_force_{first_year}"),
        F.col("lf1").alias(f"labor_force_{last_year}"),
        ((F.lit(100) * (F.col("lf1") - F.col("lf0"))) / F.col("lf0")).alias("growth_pct"),
    )
    w = Window.partitionBy("state_fips").orderBy(F.col("growth_pct").desc())
    ranked = grown.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top)


def county_rate_matrix(raw: DataFrame, first_year: int = 1990, last_year: int = 2021) -> DataFrame:
    """One row per county with its rate for every year in ``[first_year, last_year]`` as columns.

    A conditional aggregate per year (an explicit pivot) needs no job to discover the years.
    """
    county = county_year_totals(raw)
    y = F.col("year")
    rate = F.col("unemployment_rate")
    cols = [
        F.max(F.when(y == yr, rate)).alias(f"rate_{yr}") for yr in range(first_year, last_year + 1)
    ]
    return county.groupBy("fips").agg(
        F.count(F.lit(1)).cast("int").alias("years_present"), *cols
    )


def county_rate_anomalies(raw: DataFrame, threshold: float = 3.0, min_years: int = 5) -> DataFrame:
    """County-years whose town-based rate departs from the county's own history.

    For each county with at least ``min_years`` years of non-null rates, ``z`` is the year's rate
    minus the county's mean rate, divided by the sample standard deviation of its rates; rows
    with ``|z| >= threshold`` are returned. A county whose rate never varies has no anomalies.
    The window is partitioned by county, which holds one row per year.
    """
    county = county_year_totals(raw).filter(F.col("unemployment_rate").isNotNull())
    w = Window.partitionBy("fips")
    rate = F.col("unemployment_rate")
    stats = county.select(
        "fips",
        "year",
        rate,
        F.count(rate).over(w).alias("years"),
        F.avg(rate).over(w).alias("mean_rate"),
        F.stddev_samp(rate).over(w).alias("std_rate"),
    )
    scored = stats.filter((F.col("years") >= min_years) & (F.col("std_rate") > 0)).withColumn(
        "z", (rate - F.col("mean_rate")) / F.col("std_rate")
    )
    return scored.filter(F.abs("z") >= threshold).select(
        "fips", "year", "unemployment_rate", "mean_rate", "std_rate", "z"
    )


# ---------------------------------------------------------------- the same rules in SQL (DuckDB dialect), for tests

_CURRENT = f"WITH cur AS ({CURRENT_ROWS_SQL})"
_PAD = "CASE WHEN length(state_fips) < 2 THEN lpad(state_fips, 2, '0') ELSE state_fips END"

STATE_YEAR_TOTALS_SQL = f"""{_CURRENT},
agg AS (
  SELECT {_PAD} AS s, year, count(*) AS areas, sum(labor_force) AS lf, sum(employed) AS em,
         sum(unemployed) AS un
  FROM cur WHERE LAUS_code LIKE 'CT%' GROUP BY 1, 2)
SELECT s AS state_fips, year, sc.state_name, CAST(areas AS BIGINT) AS areas,
       CAST(lf AS BIGINT) AS labor_force, CAST(em AS BIGINT) AS employed,
       CAST(un AS BIGINT) AS unemployed,
       CASE WHEN lf <> 0 THEN 100 * un / lf END AS unemployment_rate
FROM agg LEFT JOIN state_codes sc ON sc.state_fips = agg.s
"""

NATIONAL_YEAR_TOTALS_SQL = f"""{_CURRENT}
SELECT year, CAST(count(*) AS BIGINT) AS areas, CAST(sum(labor_force) AS BIGINT) AS labor_force,
       CAST(sum(employed) AS BIGINT) AS employed, CAST(sum(unemployed) AS BIGINT) AS unemployed,
       CASE WHEN sum(labor_force) <> 0 THEN 100 * sum(unemployed) / sum(labor_force) END
         AS unemployment_rate
FROM cur WHERE LAUS_code LIKE 'CT%' GROUP BY year
"""

COUNTY_YEAR_TOTALS_SQL = f"""{_CURRENT}
SELECT fips, year, CAST(count(*) AS BIGINT) AS towns, CAST(sum(labor_force) AS BIGINT) AS labor_force,
       CAST(sum(employed) AS BIGINT) AS employed, CAST(sum(unemployed) AS BIGINT) AS unemployed,
       CASE WHEN sum(labor_force) <> 0 THEN 100 * sum(unemployed) / sum(labor_force) END
         AS unemployment_rate
FROM cur WHERE LAUS_code LIKE 'CT%' AND fips IS NOT NULL GROUP BY fips, year
"""

STATE_SHARE_OF_UNEMPLOYED_SQL = f"""{_CURRENT},
agg AS (SELECT {_PAD} AS s, year, sum(unemployed) AS un FROM cur WHERE LAUS_code LIKE 'CT%'
        GROUP BY 1, 2)
SELECT s AS state_fips, year, CAST(un AS BIGINT) AS unemployed,
       CASE WHEN sum(un) OVER (PARTITION BY year) <> 0
            THEN 100 * un / sum(un) OVER (PARTITION BY year) END AS share
FROM agg
"""

COUNTY_RATE_VS_STATE_SQL = f"""{_CURRENT},
t AS (SELECT {_PAD} AS s, county_fips, year, unemployed, labor_force FROM cur
      WHERE LAUS_code LIKE 'CT%' AND state_fips IS NOT NULL AND county_fips IS NOT NULL),
c AS (SELECT s, county_fips, year, sum(unemployed) AS u, sum(labor_force) AS lf FROM t GROUP BY 1, 2, 3),
st AS (SELECT s, year, sum(unemployed) AS u, sum(labor_force) AS lf FROM t GROUP BY 1, 2),
r AS (SELECT c.s, c.county_fips, c.year,
             CASE WHEN c.lf <> 0 THEN 100 * c.u / c.lf END AS county_rate,
             CASE WHEN st.lf <> 0 THEN 100 * st.u / st.lf END AS state_rate
      FROM c JOIN st ON c.s = st.s AND c.year = st.year)
SELECT s AS state_fips, county_fips, year, county_rate, state_rate, county_rate - state_rate AS gap
FROM r
"""

STATE_RANK_BY_YEAR_SQL = f"""WITH t AS ({STATE_YEAR_TOTALS_SQL})
SELECT year, state_fips, unemployment_rate,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY unemployment_rate DESC) AS INTEGER) AS rank
FROM t WHERE unemployment_rate IS NOT NULL AND state_fips IS NOT NULL
"""

STATE_AREA_COUNTS_BY_YEAR_SQL = f"""
SELECT {_PAD} AS state_fips, year,
       CAST(count(DISTINCT CASE WHEN LAUS_code LIKE 'CT%' THEN LAUS_code END) AS BIGINT) AS towns,
       CAST(count(DISTINCT CASE WHEN LAUS_code LIKE 'CN%' THEN LAUS_code END) AS BIGINT) AS counties,
       CAST(count(*) AS BIGINT) AS rows
FROM raw_employment WHERE year IS NOT NULL GROUP BY 1, 2
"""

RATE_HISTOGRAM_BY_YEAR_SQL = f"""{_CURRENT}
SELECT year, CAST(least(floor(unemployment_rate), 20) AS INTEGER) AS bin,
       CAST(count(*) AS BIGINT) AS areas
FROM cur WHERE LAUS_code LIKE 'CT%' AND unemployment_rate IS NOT NULL GROUP BY 1, 2
"""

FASTEST_GROWING_COUNTIES_SQL = f"""WITH c AS ({COUNTY_YEAR_TOTALS_SQL}),
w AS (SELECT fips, max(CASE WHEN year = 1990 THEN labor_force END) AS lf0,
             max(CASE WHEN year = 2017 THEN labor_force END) AS lf1
      FROM c GROUP BY fips),
g AS (SELECT substr(fips, 1, 2) AS state_fips, fips, lf0 AS labor_force_1990, lf1 AS labor_force_2017,
             100 * (lf1 - lf0) / lf0 AS growth_pct
      FROM w WHERE lf0 > 0 AND lf1 > 0),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY state_fips ORDER BY growth_pct DESC) AS INTEGER) AS rank
      FROM g)
SELECT * FROM r WHERE rank <= 5
"""

COUNTY_RATE_MATRIX_SQL = (
    f"WITH c AS ({COUNTY_YEAR_TOTALS_SQL})\nSELECT fips, CAST(count(*) AS INTEGER) AS years_present, "
    + ", ".join(
        f"max(CASE WHEN year = {y} THEN unemployment_rate END) AS rate_{y}" for y in range(1990, 2022)
    )
    + "\nFROM c GROUP BY fips\n"
)

COUNTY_RATE_ANOMALIES_SQL = f"""WITH c AS ({COUNTY_YEAR_TOTALS_SQL}),
r AS (SELECT fips, year, unemployment_rate FROM c WHERE unemployment_rate IS NOT NULL),
s AS (SELECT *, count(unemployment_rate) OVER (PARTITION BY fips) AS years,
             avg(unemployment_rate) OVER (PARTITION BY fips) AS mean_rate,
             stddev_samp(unemployment_rate) OVER (PARTITION BY fips) AS std_rate FROM r)
SELECT fips, year, unemployment_rate, mean_rate, std_rate,
       (unemployment_rate - mean_rate) / std_rate AS z
FROM s WHERE years >= 5 AND std_rate > 0 AND abs((unemployment_rate - mean_rate) / std_rate) >= 3
"""
