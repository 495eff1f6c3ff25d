"""Rate distributions per state and year: exact quartiles, one-pass approximate quantiles and
approximate distinct counts.

Exact quantiles are computed from value frequencies rather than by gathering each group's rates:
rates are first counted per ``(state, year, rate)`` (a map-side combined aggregate, so a hot state
costs one row per distinct rate and task), then a running count over the distinct values of a
group locates the order statistics. The per-group window only sees distinct rates, never rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.functions.text import pad_state_code
from laborpanel.operators.current import CURRENT_ROWS_SQL
from laborpanel.operators.rollups import current_towns

RATE = "unemployment_rate"


def _town_rates(raw: DataFrame) -> DataFrame:
    return current_towns(raw).filter(F.col(RATE).isNotNull()).select("s", "year", RATE)


def exact_quantiles(
    values: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float]
) -> DataFrame:
    """Exact quantiles with linear interpolation at zero-based position ``(n - 1) * p``.

    Returns ``group_cols, n, min_value, max_value`` and one column per entry of ``probs``.
    """
    freq = values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = freq.withColumn("_cum", F.sum("_cnt").over(w)).withColumn(
        "_n", F.sum("_cnt").over(Window.partitionBy(*group_cols))
    )
    v = F.col(value_col)
    aggs = [F.first("_n").alias("n"), F.min(v).alias("min_value"), F.max(v).alias("max_value")]
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        # the value at zero-based index i is the smallest value whose running count exceeds i
        aggs.append(F.min(F.when(F.col("_cum") > lo, v)).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_cum") > hi, v)).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - lo).alias(f"_{name}_frac"))
    agg = ranked.groupBy(*group_cols).agg(*aggs)
    out = [*group_cols, "n", "min_value"]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        agg = agg.withColumn(name, lo_v + frac * (hi_v - lo_v))
        out.append(name)
    return agg.select(*out, "max_value")


def rate_quartiles_by_state_year(raw: DataFrame) -> DataFrame:
    """Exact min, quartiles and max of current town rates per padded state code and year."""
    q = exact_quantiles(
        _town_rates(raw), ["s", "year"], RATE, {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    return q.select(
        F.col("s").alias("state_fips"),
        "year",
        F.col("n").cast("bigint").alias("n"),
        F.col("min_value").alias("min_rate"),
        "p25",
        "p50",
        "p75",
        F.col("max_value").alias("max_rate"),
    )


def approx_rate_quantiles_by_state_year(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of town rates, in one pass.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error ``1/accuracy``)
    that merges map-side, and returns values that occur in the group. ``n`` is exact.
    """
    pct = F.percentile_approx(RATE, [0.5, 0.9, 0.99], accuracy)
    agg = _town_rates(raw).groupBy("s", "year").agg(F.count(F.lit(1)).alias("n"), pct.alias("q"))
    return agg.select(
        F.col("s").alias("state_fips"),
        "year",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_areas_by_state(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct area codes ever reported per padded state code.

    HyperLogLog++ sketches of fixed size merge map-side; ``rows`` is exact.
    """
    return (
        raw.withColumn("s", pad_state_code("state_fips"))
        .groupBy("s")
        .agg(
            F.approx_count_distinct("LAUS_code", rsd).cast("bigint").alias("areas_estimate"),
            F.count(F.lit(1)).alias("rows"),
        )
        .withColumnRenamed("s", "state_fips")
    )


_PAD = "CASE WHEN length(state_fips) < 2 THEN lpad(state_fips, 2, '0') ELSE state_fips END"

RATE_QUARTILES_BY_STATE_YEAR_SQL = f"""WITH cur AS ({CURRENT_ROWS_SQL})
SELECT {_PAD} AS state_fips, year, CAST(count(*) AS BIGINT) AS n,
       min(unemployment_rate) AS min_rate,
       quantile_cont(unemployment_rate, 0.25) AS p25,
       quantile_cont(unemployment_rate, 0.5) AS p50,
       quantile_cont(unemployment_rate, 0.75) AS p75,
       max(unemployment_rate) AS max_rate
FROM cur WHERE LAUS_code LIKE 'CT%' AND unemployment_rate IS NOT NULL GROUP BY 1, 2
"""
