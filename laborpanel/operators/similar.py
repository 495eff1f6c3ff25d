"""Counties with a similar unemployment history.

Every county is compared with every other, in blocks: one task holds the yearly rates of at most
about two blocks of counties and returns only the nearest few of each.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.operators.current import CURRENT_ROWS_SQL
from laborpanel.operators.rollups import county_year_totals

COUNTIES_PER_BLOCK = 1_000
NEIGHBOUR_SCHEMA = "fips string, other_fips string, distance double, shared_years long"


def _nearest(one: pd.DataFrame, other: pd.DataFrame, neighbours: int, min_years: int) -> pd.DataFrame:
    """The nearest of ``other`` for each county of ``one``, equal distances by the lower code."""
    other = other.sort_values("fips", ignore_index=True)
    years = sorted({y for rows in (one, other) for held in rows["rates"] for y in held})

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        return pd.DataFrame(list(rows["rates"]), columns=years).to_numpy(dtype=float)

    a, b = matrix(one), matrix(other)
    total = np.zeros((len(one), len(other)))
    shared = np.zeros((len(one), len(other)), dtype=np.int64)
    for k in range(len(years)):
        gap = np.abs(a[:, k, None] - b[None, :, k])
        shared += ~np.isnan(gap)
        total += np.nan_to_num(gap)
    distance = np.round(total / np.maximum(shared, 1), 9)
    same = one["fips"].to_numpy()[:, None] == other["fips"].to_numpy()[None, :]
    distance[(shared < min_years) | same] = np.inf
    nearest = np.argsort(distance, axis=1, kind="stable")[:, :neighbours]
    rows = np.repeat(np.arange(len(one)), nearest.shape[1])
    columns = nearest.reshape(-1)
    found = pd.DataFrame(
        {
            "fips": one["fips"].to_numpy()[rows],
            "other_fips": other["fips"].to_numpy()[columns],
            "distance": distance[rows, columns],
            "shared_years": shared[rows, columns],
        }
    )
    return found[np.isfinite(found["distance"])]


def similar_counties(raw: DataFrame, neighbours: int = 5, min_years: int = 10) -> DataFrame:
    """The ``neighbours`` counties whose yearly rates differ least from each county's own.

    ``distance`` is the mean absolute difference over the years in which both have a rate; pairs
    with fewer than ``min_years`` such years don't count. A county's code is read from its towns'
    area codes, because the code column may be missing or lack a leading zero.
    """
    # The comparison travels with its task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    coded = raw.withColumn("fips", F.substring("LAUS_code", 3, 5))
    rates = county_year_totals(coded).where("unemployment_rate is not null")
    counties = rates.groupBy("fips").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "unemployment_rate"))).alias("rates")
    )
    blocks = -(-rates.select("fips").distinct().count() // COUNTIES_PER_BLOCK) or 1
    own = F.pmod(F.xxhash64("fips"), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asking = counties.withColumn("block", own).withColumn("against", every)
    asked = counties.withColumn("against", own).withColumn("block", every)
    near = (
        asking.groupBy("block", "against")
        .cogroup(asked.groupBy("block", "against"))
        .applyInPandas(
            lambda one, other: _nearest(one, other, neighbours, min_years)
            if len(one) and len(other)
            else pd.DataFrame(columns=["fips", "other_fips", "distance", "shared_years"]),
            NEIGHBOUR_SCHEMA,
        )
    )
    order = Window.partitionBy("fips").orderBy("distance", "other_fips")
    return (
        near.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("fips", "rank", "other_fips", "distance", "shared_years")
    )


# The same rule in SQL (DuckDB dialect), for tests.
SIMILAR_COUNTIES_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
c AS (SELECT substr(LAUS_code, 3, 5) AS fips, year, 100 * sum(unemployed) / sum(labor_force) AS rate
      FROM cur WHERE LAUS_code LIKE 'CT%' GROUP BY ALL
      HAVING sum(labor_force) <> 0 AND sum(unemployed) IS NOT NULL),
d AS (SELECT a.fips, b.fips AS other_fips, round(avg(abs(a.rate - b.rate)), 9) AS distance, count(*) AS n
      FROM c a JOIN c b ON a.year = b.year AND a.fips <> b.fips GROUP BY ALL HAVING count(*) >= 10),
r AS (SELECT *, row_number() OVER (PARTITION BY fips ORDER BY distance, other_fips) AS k FROM d)
SELECT fips, CAST(k AS INTEGER) AS rank, other_fips, distance, CAST(n AS BIGINT) AS shared_years
FROM r WHERE k <= 5
"""
