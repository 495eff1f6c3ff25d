"""Reruns, restarts and idempotence of the jobs that write, and the two streams."""

from __future__ import annotations

from pyspark.sql import functions as F

from laborpanel.operators.rollups import state_year_totals
from laborpanel.plans.ingest import backfill, ingest_employment_sheets, ingest_job
from laborpanel.plans.refresh import merge_revised, refresh, seed_raw_zone
from laborpanel.schemas import INGEST_COLUMNS, RAW_COLUMNS
from laborpanel.sources.tables import read_table
from laborpanel.streaming import sheets as sheet_stream
from laborpanel.streaming import totals as totals_stream


def _rows(df, cols):
    return sorted(df.select(*cols).collect(), key=lambda r: tuple(str(x) for x in r))


def test_ingest_rerun_gives_same_raw_zone(spark, scratch, small):
    grid = read_table(spark, small, "sheet_rows")
    first, raw_path, _ = ingest_job(spark, grid, scratch)
    once = _rows(first, INGEST_COLUMNS)
    second, _, _ = ingest_job(spark, grid, scratch)
    assert _rows(second, INGEST_COLUMNS) == once
    skipped = {r["file"] for r in spark.read.parquet(f"{scratch}/skipped_files").collect()}
    assert skipped and all(not f.endswith(".xlsx") for f in skipped)


def test_merge_is_idempotent(spark, small):
    new, _ = ingest_employment_sheets(read_table(spark, small, "sheet_rows"))
    raw = read_table(spark, small, "raw_employment")
    once = merge_revised(new, raw)
    twice = merge_revised(new, once)
    cols = [c for c in once.columns if c != "loaded_at"]
    assert _rows(once, cols) == _rows(twice, cols)
    # NULL-year rows on both sides never match, yet appear once
    assert once.filter("year IS NULL").count() == (
        raw.filter("year IS NULL").count() + new.filter("year IS NULL").count()
    )


def test_refresh_rerun_and_resume(spark, scratch, small):
    grid = read_table(spark, small, "sheet_rows")
    states = read_table(spark, small, "state_codes")
    zone = seed_raw_zone(read_table(spark, small, "raw_employment"), f"{scratch}/raw")
    first = refresh(spark, grid, zone, states, scratch, "refresh_test_t")
    cols = first.columns
    rows = _rows(first, cols)
    again = refresh(spark, grid, zone, states, scratch, "refresh_test_t")
    assert _rows(again, cols) == rows
    assert spark.read.parquet(zone).select(*RAW_COLUMNS).count() == len(rows)


def test_stream_ingest_with_restart_equals_batch(spark, scratch, small):
    grid = read_table(spark, small, "sheet_rows")
    landing, cp = f"{scratch}/landing", f"{scratch}/cp"
    wave = F.pmod(F.xxhash64("file"), F.lit(3))
    for w in (2, 0, 1):
        grid.filter(wave == w).repartition("file").write.mode("append").partitionBy("file").parquet(landing)
        # each run stops when the files present are done; the next resumes from the checkpoint
        sheet_stream.start_sheet_ingest(
            spark, landing, f"{scratch}/raw", f"{scratch}/q", f"{scratch}/s", cp, max_files_per_trigger=2
        ).awaitTermination()
    # a restart with nothing new changes nothing
    sheet_stream.start_sheet_ingest(
        spark, landing, f"{scratch}/raw", f"{scratch}/q", f"{scratch}/s", cp
    ).awaitTermination()
    streamed = sheet_stream.read_ingested(spark, f"{scratch}/raw")
    batch, _ = ingest_employment_sheets(grid)
    assert _rows(streamed, INGEST_COLUMNS) == _rows(batch, INGEST_COLUMNS)


def test_stream_totals_with_late_winners_equal_batch(spark, scratch, odd):
    raw = read_table(spark, odd, "raw_employment")
    states = read_table(spark, odd, "state_codes")
    arrivals, store, cp = f"{scratch}/arrivals", f"{scratch}/store", f"{scratch}/cp"
    # the newest loads arrive first, so later arrivals mostly lose and some older rows win late
    newest_first = F.pmod(F.xxhash64("LAUS_code", "year", "loaded_at"), F.lit(3))
    for w in (0, 1, 2):
        raw.filter(newest_first == w).repartition(2).write.mode("append").parquet(arrivals)
        totals_stream.start_state_totals(spark, arrivals, store, cp, max_files_per_trigger=1).awaitTermination()
    totals_stream.start_state_totals(spark, arrivals, store, cp).awaitTermination()
    streamed = totals_stream.state_totals(spark, store, states)
    batch = state_year_totals(raw, states)
    cols = batch.columns
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_many_small_workbooks_share_a_micro_batch(spark, scratch):
    """Made-up grids of one row each; more of them than there are rows in most workbooks."""
    names = F.format_string("laucnty12_%d.xlsx", "id")
    grid = spark.range(0, 510, 1, 4).select(names.alias("file"), F.lit(0).alias("row_no"), F.array(F.lit("x")).alias("cells"))
    grid.write.partitionBy("file").parquet(f"{scratch}/landing")
    paths = [f"{scratch}/{name}" for name in ("landing", "raw", "q", "s", "cp")]
    sheet_stream.start_sheet_ingest(spark, *paths).awaitTermination()
    loads = spark.read.parquet(f"{scratch}/raw_loads")
    assert (loads.count(), loads.select("load_batch").distinct().count()) == (510, 1)


def test_stream_totals_keep_their_state_on_disk(spark, scratch, small):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    read_table(spark, small, "raw_employment").write.parquet(f"{scratch}/arrivals")
    query = totals_stream.start_state_totals(spark, f"{scratch}/arrivals", f"{scratch}/store", f"{scratch}/cp")
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert "rocksdbPutCount" in state["customMetrics"]
    assert spark.conf.get(key) == before
