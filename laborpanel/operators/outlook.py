"""County job markets over time: how they came through national downturns, and forecasts.

Both reports start from one rate per county and year. A county has at most one row per year, so its
whole history fits a single row, and what is learnt over all counties is a few sums per year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.operators.current import CURRENT_ROWS_SQL
from laborpanel.operators.lookup import bounded_broadcast
from laborpanel.operators.rollups import NATIONAL_YEAR_TOTALS_SQL, county_year_totals, national_year_totals

# Tables with at most one row per year are broadcast; anything longer is joined normally.
YEARS_MAX_ROWS = 10_000
FIRST_FORECAST, LAST_FORECAST, LEAST_YEARS = 2008, 2018, 10
# Added to the spread of each predictor, in squared percentage points a year, so that a short history moves
# the forecast little.
DAMPING = 5.0


def county_rates(raw: DataFrame) -> DataFrame:
    """``(fips, year, rate)`` for every county and year with a rate.

    A county's code is read from its towns' area codes, because the code column may be missing or
    lack a leading zero.
    """
    coded = raw.withColumn("fips", F.substring("LAUS_code", 3, 5))
    rates = county_year_totals(coded).where("unemployment_rate is not null")
    return rates.select("fips", "year", F.col("unemployment_rate").alias("rate"))


def national_downturns(raw: DataFrame) -> DataFrame:
    """``(start_year, end_year)`` of each longest run of years with a rising national rate.

    ``start_year`` is the year before the first rise. A year rises only against the calendar year
    before it.
    """
    in_order = Window.partitionBy(F.lit(0)).orderBy("year")  # one row per year
    rates = national_year_totals(raw).where("unemployment_rate is not null")
    before = F.lag(F.struct("year", "unemployment_rate")).over(in_order)
    rising = rates.withColumn("before", before).where(
        (F.col("before.year") == F.col("year") - 1) & (F.col("unemployment_rate") > F.col("before.unemployment_rate"))
    )
    runs = rising.withColumn("run", F.col("year") - F.row_number().over(in_order))
    return runs.groupBy("run").agg((F.min("year") - 1).alias("start_year"), F.max("year").alias("end_year")).drop("run")


def county_downturn_recovery(raw: DataFrame) -> DataFrame:
    """For each national downturn and county: the rate before it, the worst, and the year of recovery.

    A county has recovered in the first year after the downturn with a rate no higher than before
    it; ``recovered_year`` is NULL if there is none yet. Counties without a rate in the year
    before the downturn are left out.
    """
    history = F.collect_list(F.struct("year", "rate")).over(Window.partitionBy("fips"))
    downturns = bounded_broadcast(national_downturns(raw), YEARS_MAX_ROWS)
    hit = county_rates(raw).withColumn("history", history).join(downturns, F.col("year") == F.col("start_year"))
    during = F.filter("history", lambda x: x["year"].between(F.col("start_year"), F.col("end_year")))
    back = F.filter("history", lambda x: (x["year"] > F.col("end_year")) & (x["rate"] <= F.col("rate")))
    return hit.select(
        "fips",
        "start_year",
        "end_year",
        F.col("rate").alias("start_rate"),
        F.array_max(F.transform(during, lambda x: x["rate"])).alias("worst_rate"),
        F.array_min(F.transform(back, lambda x: x["year"])).alias("recovered_year"),
    )


def _slopes(sums: DataFrame) -> DataFrame:
    """Per year: how the change of a rate followed from ``gap`` and ``trend`` in all years before it.

    Damped least squares without a constant, from sums of products per year.
    """
    earlier = Window.partitionBy(F.lit(0)).orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = {c: F.sum(c).over(earlier) for c in ("gg", "gt", "tt", "gy", "ty")}
    gg, tt = total["gg"] + DAMPING, total["tt"] + DAMPING
    size = gg * tt - total["gt"] * total["gt"]
    return sums.select(
        (F.col("year") + 1).alias("known"),
        ((total["gy"] * tt - total["ty"] * total["gt"]) / size).alias("by_gap"),
        ((total["ty"] * gg - total["gy"] * total["gt"]) / size).alias("by_trend"),
    )


def forecast_county_rates(
    raw: DataFrame, first: int = FIRST_FORECAST, last: int = LAST_FORECAST, least_years: int = LEAST_YEARS
) -> DataFrame:
    """Each county's expected rate for the years ``first`` to ``last``, beside what came.

    A county gets a forecast for a year if it has a rate in the year before and in at least
    ``least_years`` earlier years. The forecast adds to the last rate a part of its distance from the
    county's own mean and a part of its latest change. Both parts are learnt from the changes of
    all counties in earlier years, so later figures never alter a forecast.
    """
    so_far = Window.partitionBy("fips").orderBy("year")
    one_year = so_far.rangeBetween(-1, -1)
    known = county_rates(raw).select(
        "fips",
        (F.col("year") + 1).alias("year"),
        F.col("rate").alias("last_rate"),
        F.count("*").over(so_far).alias("years"),
        (F.avg("rate").over(so_far) - F.col("rate")).alias("gap"),
        F.coalesce(F.col("rate") - F.max("rate").over(one_year), F.lit(0.0)).alias("trend"),
        F.max("rate").over(so_far.rangeBetween(1, 1)).alias("actual"),
    )

    def total(a: str | Column, b: str | Column) -> Column:
        return F.sum(F.col(a) * F.col(b))

    sums = (
        known.withColumn("change", F.col("actual") - F.col("last_rate"))
        .where("change is not null")
        .groupBy("year")
        .agg(
            total("gap", "gap").alias("gg"), total("gap", "trend").alias("gt"), total("trend", "trend").alias("tt"),
            total("gap", "change").alias("gy"), total("trend", "change").alias("ty"),
        )
    )
    slopes = bounded_broadcast(_slopes(sums), YEARS_MAX_ROWS)
    forecast = F.col("last_rate") + F.coalesce(
        F.col("by_gap") * F.col("gap") + F.col("by_trend") * F.col("trend"), F.lit(0.0)
    )
    return (
        known.where(F.col("year").between(first, last) & (F.col("years") >= least_years))
        .join(slopes, F.col("year") == F.col("known"), "left")
        # Sums may differ in their last digits from run to run; the forecasts don't.
        .select("fips", "year", F.round(forecast, 6).alias("forecast"), "last_rate", "actual")
    )


# ---------------------------------------------------------------- the same rules in SQL (DuckDB dialect), for tests

COUNTY_RATES_SQL = f"""
SELECT substr(LAUS_code, 3, 5) AS fips, year, 100 * sum(unemployed) / sum(labor_force) AS rate
FROM ({CURRENT_ROWS_SQL}) WHERE LAUS_code LIKE 'CT%' GROUP BY ALL
HAVING sum(labor_force) <> 0 AND sum(unemployed) IS NOT NULL
"""

COUNTY_DOWNTURN_RECOVERY_SQL = f"""
WITH n AS ({NATIONAL_YEAR_TOTALS_SQL}),
up AS (SELECT a.year FROM n a JOIN n b ON b.year = a.year - 1 AND a.unemployment_rate > b.unemployment_rate),
d AS (SELECT s.year - 1 AS start_year,
             (SELECT min(e.year) FROM up e WHERE e.year >= s.year AND e.year + 1 NOT IN (SELECT year FROM up)) AS end_year
      FROM up s WHERE s.year - 1 NOT IN (SELECT year FROM up)),
c AS ({COUNTY_RATES_SQL})
SELECT c.fips, d.start_year, d.end_year, c.rate AS start_rate,
       (SELECT max(rate) FROM c w WHERE w.fips = c.fips AND w.year BETWEEN d.start_year AND d.end_year) AS worst_rate,
       (SELECT min(year) FROM c r WHERE r.fips = c.fips AND r.year > d.end_year AND r.rate <= c.rate) AS recovered_year
FROM c JOIN d ON c.year = d.start_year
"""
