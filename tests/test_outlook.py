"""County outlooks, unbroken series and load cleanup on a few made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from laborpanel.operators.gaps import complete_area_series
from laborpanel.operators.outlook import county_downturn_recovery, forecast_county_rates
from laborpanel.plans.cleanup import remove_superseded_loads
from laborpanel.plans.refresh import seed_raw_zone
from laborpanel.schemas import LOAD_RUNS_SCHEMA, RAW_SCHEMA

LOADED = dt.datetime(2020, 1, 1)


def _row(code, year, force, unemployed, period=2010, loaded=LOADED):
    rate = 100 * unemployed / force if force else 0.0
    employed = None if unemployed is None else force - unemployed
    return (code, "01", "001", "A, AL", year, force, employed, unemployed, rate, "01001", period, "f", loaded)


def test_downturn_hits_and_recovery(spark):
    # The national rate is 5, 6, 8, 7, 5: one downturn, from 2000 to 2002.
    rates = {"CT0100100001": [40, 60, 100, 90, 40], "CT0100300001": [60, 60, 60, 50, 60], "CT0100500001": [50, 60, 80, 70, 51]}
    rows = [_row(code, 2000 + i, 1000, u) for code, us in rates.items() for i, u in enumerate(us)]
    found = {r.fips: tuple(r)[1:] for r in county_downturn_recovery(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert found == {
        "01001": (2000, 2002, 4.0, 10.0, 2004),
        "01003": (2000, 2002, 6.0, 6.0, 2003),
        "01005": (2000, 2002, 5.0, 8.0, None),
    }


def test_missing_years_lie_on_a_line(spark):
    code = "CT0100100001"
    rows = [_row(code, 2000, 1000, 100), _row(code, 2001, 0, 0), _row(code, 2004, 2000, 300), _row("CT0100100002", 2000, 0, 0)]
    found = complete_area_series(spark.createDataFrame(rows, RAW_SCHEMA)).orderBy("year").collect()
    assert [(r.year, r.labor_force, r.unemployed, r.estimated) for r in found] == [
        (2000, 1000, 100, False), (2001, 1250, 150, True), (2002, 1500, 200, True),
        (2003, 1750, 250, True), (2004, 2000, 300, False),
    ]
    assert found[1].unemployment_rate == pytest.approx(12)


def test_forecasts_beat_the_last_rate_and_know_no_later_year(spark, medium):
    raw = spark.read.parquet(f"{medium}/raw_employment.parquet")
    found = forecast_county_rates(raw).toPandas().set_index(["fips", "year"])
    known = found.dropna(subset=["actual"])
    assert not found["forecast"].isna().any()
    assert (known.forecast - known.actual).abs().mean() < (known.last_rate - known.actual).abs().mean()
    # Other figures from 2012 on leave the forecasts up to 2012 as they are.
    other = raw.withColumn("unemployed", F.when(F.col("year") < 2012, F.col("unemployed")).otherwise(F.lit(7)))
    again = forecast_county_rates(other).toPandas().set_index(["fips", "year"])
    early = found.index.get_level_values("year") <= 2012
    assert again.loc[found.index[early], "forecast"].equals(found.loc[early, "forecast"])


def test_rows_of_superseded_loads_go(spark, scratch):
    first, second, other = (dt.datetime(2020, 1, day) for day in (1, 2, 3))
    rows = [
        _row("CT0100100001", 2000, 10, 1, 2000, first),  # only in the first load
        _row("CT0100100002", 2000, 10, 1, 2000, second),
        _row("CT0100100003", 2000, 10, 1, 2000, other),  # belongs to no load
        _row("CT0100100004", 2001, 10, 1, 2001, first),  # the only row of its period
    ]
    runs = [
        (i, file, period, i, at, at, status, 1, None)
        for i, (file, period, at, status) in enumerate(
            [
                ("a.xlsx", 2000, first, "success"), ("a.xlsx", 2000, second, "success"),
                ("a.xlsx", 2000, other, "failed"), ("b.xlsx", 2001, first, "success"), ("b.xlsx", 2001, other, "success"),
            ]
        )
    ]
    zone = seed_raw_zone(spark.createDataFrame(rows, RAW_SCHEMA), f"{scratch}/zone")
    loads = spark.createDataFrame(runs, LOAD_RUNS_SCHEMA)
    for _ in range(2):
        kept = remove_superseded_loads(zone, loads, scratch)
        assert {r.LAUS_code[-1] for r in kept.collect()} == {"2", "3"}
