"""County rate anomalies on made-up town rows with one clear spike."""

from __future__ import annotations

import datetime as dt

from laborpanel.operators.rollups import county_rate_anomalies
from laborpanel.schemas import RAW_SCHEMA


def test_spike_is_flagged_and_flat_county_is_not(spark):
    loaded = dt.datetime(2020, 1, 1)
    rows = []
    # made up: county 01001 steady at 5% with a 30% year; county 01003 flat at 4%
    for y in range(2000, 2012):
        un = 300 if y == 2008 else 50
        rows.append(("CT0100100001", "01", "001", "A, AL", y, 1000, 1000 - un, un, un / 10, "01001", y, "f", loaded))
        rows.append(("CT0100300001", "01", "003", "B, AL", y, 1000, 960, 40, 4.0, "01003", y, "f", loaded))
    out = county_rate_anomalies(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert [(r["fips"], r["year"]) for r in out] == [("01001", 2008)]
    assert out[0]["z"] > 3
