"""Joins against small lookup tables, broadcast only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A state lookup has one row per state; anything far larger is not a lookup and is joined normally.
STATE_LOOKUP_MAX_ROWS = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the join is left to the
    planner (adaptive execution still broadcasts at run time if the side turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def state_names_by_abbr(states: DataFrame) -> DataFrame:
    """``state_abbr -> state_full`` from the state lookup, ready to broadcast."""
    return bounded_broadcast(
        states.select(
            F.col("state_abbr").alias("_abbr"), F.col("state_name").alias("state_full")
        ),
        STATE_LOOKUP_MAX_ROWS,
    )


def state_names_by_code(states: DataFrame) -> DataFrame:
    """``state_fips -> state_name`` from the state lookup, ready to broadcast."""
    return bounded_broadcast(
        states.select(F.col("state_fips").alias("_code"), "state_name"),
        STATE_LOOKUP_MAX_ROWS,
    )
