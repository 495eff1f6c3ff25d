"""Shape of the physical plans: no shuffle or Python where none is needed, partial work before
shuffles, filters reaching the scan."""

from __future__ import annotations

from laborpanel.operators.current import current_rows
from laborpanel.operators.quality import dedupe_exact_rows
from laborpanel.operators.quantiles import rate_quartiles_by_state_year
from laborpanel.plans.enrich import enrich_employment
from laborpanel.plans.ingest import ingest_employment_sheets
from laborpanel.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrich_has_no_shuffle_and_no_python(spark, small):
    df = enrich_employment(read_table(spark, small, "raw_employment"), read_table(spark, small, "state_codes"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_enrich_reads_only_needed_columns(spark, small):
    df = enrich_employment(read_table(spark, small, "raw_employment"), read_table(spark, small, "state_codes"))
    plan = _plan(df)
    assert "loaded_at" not in plan and "source_file" not in plan


def test_current_rows_limit_runs_before_the_shuffle(spark, small):
    plan = _plan(current_rows(read_table(spark, small, "raw_employment")))
    assert "WindowGroupLimit" in plan


def test_ingest_has_no_python(spark, small):
    rows, _ = ingest_employment_sheets(read_table(spark, small, "sheet_rows"))
    plan = _plan(rows)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_exact_quartiles_never_gather_group_values(spark, small):
    plan = _plan(rate_quartiles_by_state_year(read_table(spark, small, "raw_employment")))
    assert "collect_list" not in plan and "percentile(" not in plan


def test_top_k_per_year_limits_before_the_shuffle(spark, small):
    from laborpanel.operators.series import top_rate_areas_per_year

    plan = _plan(top_rate_areas_per_year(read_table(spark, small, "raw_employment")))
    # one partial limit below the exchange for current rows and one for the per-year ranking
    assert plan.count("WindowGroupLimit") >= 3


def test_distinct_counts_are_combined_map_side(spark, small):
    from laborpanel.operators.rollups import state_area_counts_by_year

    plan = _plan(state_area_counts_by_year(read_table(spark, small, "raw_employment")))
    assert "partial_count" in plan and "collect_set" not in plan and "collect_list" not in plan


def test_lookup_broadcast_is_size_checked(spark, small):
    from pyspark.sql import functions as F

    from laborpanel.operators.lookup import bounded_broadcast

    states = read_table(spark, small, "state_codes")
    hinted = bounded_broadcast(states, 100)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower()
    big = spark.range(1000).withColumn("k", F.col("id"))
    unhinted = bounded_broadcast(big, 100)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in unhinted.lower()


def test_copies_are_counted_after_rows_are_dealt_out(spark, small):
    """Counting before the shuffle would hold every row that a task reads."""
    plan = _plan(dedupe_exact_rows(read_table(spark, small, "raw_employment")))
    assert plan.rindex("HashAggregate") < plan.index("Exchange") < plan.index("FileScan")
