"""Loads that follow each other must not lose what earlier ones wrote. All rows are made up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from laborpanel.plans import ingest, refresh
from laborpanel.schemas import LOAD_RUNS_SCHEMA

GRID = "file string, row_no int, cells array<string>"


def _sheet(file, *areas):
    """A workbook grid: header, five preamble rows, one row per (code, labour force), footer."""
    blank = [None] * 10
    data = [[code, "01", "001", "Ash, AL", "2012", None, force, "8", "2", "20.0"] for code, force in areas]
    return [(file, i, cells) for i, cells in enumerate([blank] * 6 + data + [blank] * 3)]


def _load(spark, folder, *rows):
    grid = spark.createDataFrame([r for sheet in rows for r in sheet], GRID)
    return ingest.ingest_job(spark, grid, folder)


def test_later_years_and_unnamed_periods_are_kept_apart(spark, scratch):
    for file in ("laucnty22_1.xlsx", "laucnty23_1.xlsx", "extra_a.xlsx", "extra_b.xlsx"):
        rows, _, _ = _load(spark, scratch, _sheet(file, ("CN1", "10")))
    found = {(r.file, r.period) for r in rows.collect()}
    assert found == {
        ("laucnty22_1.xlsx", 2022), ("laucnty23_1.xlsx", 2023),
        ("extra_a.xlsx", None), ("extra_b.xlsx", None),
    }


def test_refresh_keeps_every_workbook_without_a_year(spark, scratch):
    states = spark.createDataFrame([("AL", "Alba", "01")], "state_abbr string, state_name string, state_fips string")

    def refreshed(name, *rows):
        grid = spark.createDataFrame([r for sheet in rows for r in sheet], GRID)
        return refresh.refresh(spark, grid, f"{scratch}/{name}", states, f"{scratch}/{name}-work", f"refreshed_{name}")

    for force, sheet in (("10", "first.xlsx"), ("11", "second.xlsx"), ("12", "laucnty22_1.xlsx"), ("13", "first.xlsx")):
        found = refreshed("zone", _sheet(sheet, ("CN1", force)))
    assert {(r.period, r.labor_force) for r in found.collect()} == {(None, 11), (2022, 12), (None, 13)}
    for clock in ("timestamp", "timestamp_ntz"):
        loaded = refresh.as_raw_rows(
            ingest.ingest_employment_sheets(spark.createDataFrame(_sheet("laucnty12_1.xlsx", ("CN1", "9")), GRID))[0],
            datetime(2020, 1, 1),
        ).withColumn("loaded_at", F.col("loaded_at").cast(clock))
        refresh.seed_raw_zone(loaded, f"{scratch}/{clock}")
        assert refreshed(clock, _sheet("laucnty13_1.xlsx", ("CN1", "10"))).count() == 2
        assert dict(spark.read.parquet(f"{scratch}/{clock}/period=2013").dtypes)["loaded_at"] == clock


def test_quarantine_keeps_the_latest_run_of_every_file(spark, scratch):
    _load(spark, scratch, _sheet("laucnty17_1.xlsx", ("CN1", "ten")), _sheet("laucnty16_1.xlsx", ("CN2", "x")))
    _load(spark, scratch, _sheet("laucnty12_1.xlsx", ("CN3", "10")))
    _load(spark, scratch, _sheet("laucnty16_1.xlsx", ("CN2", "10")))
    held = ingest.current_quarantine(spark, scratch).collect()
    assert [(r.file, r.bad_columns) for r in held] == [("laucnty17_1.xlsx", ["labor_force"])]


def test_backfill_twice(spark, scratch):
    spark.createDataFrame([], LOAD_RUNS_SCHEMA).write.parquet(f"{scratch}/runs")
    sheets = _sheet("laucnty12_1.xlsx", ("CN1", "10"), ("CN2", "ten"))
    grid = spark.createDataFrame(sheets, GRID)
    first = ingest.backfill(spark, grid, f"{scratch}/runs", f"{scratch}/raw", scratch)
    assert first.count() == 1
    again = ingest.backfill(spark, grid, f"{scratch}/runs", f"{scratch}/raw", scratch)
    assert again.count() == 0
    assert ingest.current_quarantine(spark, scratch).count() == 1
    fresh = ingest.backfill(spark, grid, f"{scratch}/runs", f"{scratch}/empty", scratch)
    assert fresh.count() == 0


def test_merge_keeps_areas_that_a_new_issue_omits(spark):
    def merged(raw, *areas):
        grid = spark.createDataFrame(_sheet("laucnty12_1.xlsx", *areas), GRID)
        rows, _ = ingest.ingest_employment_sheets(grid)
        return refresh.merge_revised(rows, raw, datetime(2020, 1, 1))

    empty = refresh.as_raw_rows(
        ingest.ingest_employment_sheets(spark.createDataFrame([], GRID))[0], datetime(2020, 1, 1)
    )
    both = merged(empty, ("CN1", "10"), ("CN2", "10"))
    revised = merged(both, ("CN1", "11"))
    assert {(r.LAUS_code, r.labor_force) for r in revised.collect()} == {("CN1", 11), ("CN2", 10)}


def test_merging_one_workbook_leaves_the_files_of_other_periods(spark, scratch):
    def rows(*sheets):
        grid = spark.createDataFrame([r for sheet in sheets for r in sheet], GRID)
        return ingest.ingest_employment_sheets(grid)[0]

    # All sheets report 2012, so a later issue takes over the areas that it lists.
    first = rows(_sheet("laucnty12_1.xlsx", ("CN1", "10"), ("CN2", "10")), _sheet("laucnty13_1.xlsx", ("CN3", "10")),
                 _sheet("laucnty14_1.xlsx", ("CN4", "10")), _sheet("other.xlsx", ("CN5", "10")))
    zone = refresh.seed_raw_zone(refresh.as_raw_rows(first, datetime(2020, 1, 1)), f"{scratch}/zone")
    before = set(spark.read.parquet(zone).inputFiles())
    for _ in range(2):
        revised = rows(_sheet("laucnty15_1.xlsx", ("CN2", "11"), ("CN3", "11"), ("CN5", "11")))
        merged = refresh.merge_into_zone(revised, zone, scratch)
        found = {(r.LAUS_code, r.labor_force, r.period) for r in merged.collect()}
        assert merged.count() == 5 and found == {
            ("CN1", 10, 2012), ("CN2", 11, 2015), ("CN3", 11, 2015), ("CN4", 10, 2014), ("CN5", 11, 2015),
        }
    kept = before & set(spark.read.parquet(zone).inputFiles())
    assert len(kept) == 1 and "period=2014" in kept.pop()


def test_a_workbook_that_lands_again_counts_once_in_the_stream(spark, scratch):
    from laborpanel.streaming import sheets

    def land(*found):
        for sheet in found:
            spark.createDataFrame(sheet, GRID).coalesce(1).write.mode("append").partitionBy("file").parquet(f"{scratch}/in")

    def ingested():
        paths = [f"{scratch}/{x}" for x in ("in", "raw", "bad", "skipped", "checkpoint")]
        sheets.start_sheet_ingest(spark, *paths).awaitTermination()
        return {(r.file, r.LAUS_code, r.labor_force) for r in sheets.read_ingested(spark, paths[1]).collect()}

    one, other = "laucnty12_1.xlsx", "laucnty13_1.xlsx"
    land(_sheet(one, ("CN1", "10"), ("CN2", "10")), _sheet(other, ("CN3", "10")), _sheet(one, ("CN1", "11")))
    assert ingested() == {(one, "CN1", 11), (other, "CN3", 10)}
    land(_sheet(other, ("CN3", "12"), ("CN4", "12")))
    assert ingested() == {(one, "CN1", 11), (other, "CN3", 12), (other, "CN4", 12)}
