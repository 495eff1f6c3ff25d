"""Approximate reports checked against exact brute-force answers computed in pandas."""

from __future__ import annotations

import math

import numpy as np

from laborpanel.operators.current import current_rows
from laborpanel.operators.quantiles import (
    approx_distinct_areas_by_state,
    approx_rate_quantiles_by_state_year,
)
from laborpanel.sources.tables import read_table


def _pad(s):
    return s if s is None or len(s) >= 2 else s.rjust(2, "0")


def test_approx_quantiles_are_group_values_within_rank_bounds(spark, medium):
    raw = read_table(spark, medium, "raw_employment")
    got = {(r["state_fips"], r["year"]): r for r in approx_rate_quantiles_by_state_year(raw).collect()}
    cur = current_rows(raw).toPandas()
    towns = cur[cur["LAUS_code"].str.startswith("CT") & cur["unemployment_rate"].notna()].copy()
    towns["s"] = towns["state_fips"].map(_pad)
    groups = towns.groupby(["s", "year"], dropna=False)["unemployment_rate"]
    assert len(got) == groups.ngroups
    for (s, y), rates in groups:
        s = None if isinstance(s, float) else s
        v = np.sort(rates.to_numpy())
        n = len(v)
        row = got[(s, int(y))]
        assert row["n"] == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = row[name]
            assert value in set(v)
            lo = v[max(1, math.ceil(max(p - 0.01, 0) * n)) - 1]
            hi = v[max(1, math.ceil(min(p + 0.01, 1) * n)) - 1]
            assert lo <= value <= hi, (s, y, name, value, lo, hi)


def test_approx_distinct_within_tolerance(spark, medium):
    raw = read_table(spark, medium, "raw_employment")
    got = {r["state_fips"]: r for r in approx_distinct_areas_by_state(raw).collect()}
    pdf = raw.select("state_fips", "LAUS_code").toPandas()
    pdf["s"] = pdf["state_fips"].map(_pad)
    exact = pdf.groupby("s", dropna=False).agg(areas=("LAUS_code", "nunique"), rows=("LAUS_code", "size"))
    assert len(got) == len(exact)
    for s, row in exact.iterrows():
        key = None if isinstance(s, float) else s
        est = got[key]["areas_estimate"]
        assert got[key]["rows"] == row["rows"]
        if row["areas"] < 40:
            assert abs(est - row["areas"]) <= 2
        else:
            assert abs(est - row["areas"]) <= 0.05 * row["areas"]
