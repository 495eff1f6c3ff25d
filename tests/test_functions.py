"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from laborpanel.functions import (
    concat_key,
    format_period,
    pad_state_code,
    period_from_file,
    split_field,
    split_pieces,
)
from laborpanel.plans.enrich import enrich_employment


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_area_titles(spark):
    titles = [
        "Alder County, AL",
        "Capital District",
        "Birch, North, AK",
        "Cedar,AL",
        "Elm County, ",
        "  X, AB ",
        None,
        "a.b, c",  # the separator is matched literally, not as a pattern
    ]
    county = _one_col(spark, titles, lambda c: split_field(c, 0))
    state = _one_col(spark, titles, lambda c: split_field(c, 1))
    pieces = _one_col(spark, titles, lambda c: F.size(split_pieces(c)))
    assert county == ["Alder County", "Capital District", "Birch", "Cedar,AL", "Elm County", "  X", None, "a.b"]
    assert state == ["AL", None, "North", None, "", "AB ", None, "c"]
    assert pieces[:6] == [2, 1, 3, 1, 2, 2]


def test_concat_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("01", "001"), ("01", None), (None, "003")], "a string, b string")
    assert [r[0] for r in df.select(concat_key("a", "b")).collect()] == ["01001", None, None]


def test_pad_state_code_pads_short_codes_only(spark):
    assert _one_col(spark, ["1", "01", "123", None, ""], pad_state_code) == ["01", "01", "123", None, "00"]


def test_period_from_file_reads_two_digit_years_in_the_series_window(spark):
    files = [
        "laucnty90_00001.xlsx",
        "laucnty99.xlsx",
        "laucnty00_00003.xlsx",
        "laucnty21_00000.xlsx",
        "laucnty22_00000.xlsx",
        "~$laucnty15_00950.xlsx",
        "co-est_00000.xlsx",
    ]
    assert _one_col(spark, files, period_from_file) == [1990, 1999, 2000, 2021, 2022, 2015, None]


def test_format_period(spark):
    assert _one_col(spark, [1999, 2000, 2005], lambda c: format_period(c, 2), "int") == ["99", "00", "05"]
    assert _one_col(spark, [1999, 2000], lambda c: format_period(c, 4), "int") == ["1999", "2000"]


def test_enrich_edge_labels(spark):
    # made-up rows for the test: one per label shape
    raw = spark.createDataFrame(
        [
            ("CN01001", "01", "001", "Alder County, AL", 2005, 1000, 957, 43, 4.3, "01001"),
            ("CN01003", "01", "003", "Capital District", 2005, 1, 1, 0, 0.0, "01003"),
            ("CN72001", "72", "001", "Isla Municipio, PR", 2005, 1, 1, 0, 0.0, "72001"),
            ("CN01005", "01", "005", "Dale County, al", None, 1, 1, 0, 0.0, "01005"),
            ("CN01007", "01", None, None, 2006, None, None, None, None, None),
            ("CN01007", "01", None, None, 2006, None, None, None, None, None),
        ],
        "LAUS_code string, state_fips string, county_fips string, county_state string, year int, "
        "labor_force bigint, employed bigint, unemployed bigint, unemployment_rate double, fips string",
    )
    states = spark.createDataFrame([("AL", "Alabama", "01")], "state_abbr string, state_name string, state_fips string")
    out = enrich_employment(raw, states).orderBy("fips", "county").collect()
    assert len(out) == 6
    by_county = {r["county"]: r for r in out}
    assert by_county["Alder County"]["state_full"] == "Alabama"
    assert by_county["Capital District"]["state"] is None
    assert by_county["Isla Municipio"]["state"] == "PR" and by_county["Isla Municipio"]["state_full"] is None
    assert by_county["Dale County"]["state"] == "al" and by_county["Dale County"]["state_full"] is None
    assert sum(1 for r in out if r["county"] is None) == 2


def test_map_lookup_exact_keys(spark):
    from laborpanel.functions import map_lookup

    got = _one_col(spark, ["AL", "al", "PR", None], lambda c: map_lookup(c, {"AL": "Alabama", "DC": "District"}))
    assert got == ["Alabama", None, None, None]


def test_period_manifest_and_tagging(spark):
    from laborpanel.sources.manifest import pending_periods, period_manifest, tag_periods

    manifest = period_manifest(spark)
    rows = {r["period"]: r for r in manifest.collect()}
    assert len(rows) == 32
    assert rows[1999]["source_name"] == "laucnty99.xlsx" and rows[2000]["yy"] == "00"
    assert rows[2005]["target_name"] == "us_employment_2005.parquet"
    files = spark.createDataFrame([("laucnty99_00001.xlsx",), ("laucnty00.xlsx",), ("other.xlsx",)], "file string")
    tagged = {r["file"]: r["period"] for r in tag_periods(files, manifest).collect()}
    assert tagged == {"laucnty99_00001.xlsx": 1999, "laucnty00.xlsx": 2000, "other.xlsx": None}
    loaded = spark.createDataFrame([(y,) for y in range(1990, 2018)], "period int")
    assert sorted(r["period"] for r in pending_periods(manifest, loaded).collect()) == list(range(2018, 2022))
