"""Readers and writers: CSV round trips, drifting Parquet types, globs, per-period rewrites,
compaction, lake zones and catalog tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from laborpanel.plans.publish import publish_employment_warehouse
from laborpanel.plans.enrich import enrich_employment
from laborpanel.schemas import PROCESSED_COLUMNS, RAW_SCHEMA
from laborpanel.sources import parquet
from laborpanel.sources.tables import read_table

TRICKY = [
    # made-up rows: codes with leading zeros, titles with commas, quotes, edge spaces and letters
    ("CN01001", "01", "001", 'Alder "Old" County, AL', 2005, 10, 9, 1, 4.3, "01001"),
    ("CN01003", "01", "003", "  Birch, North, AK ", None, None, None, None, None, "01003"),
    ("CN01005", "1", None, "Ça Ira, BA", 2006, 0, 0, 0, 0.0, None),
    ("CN01007", "01", "007", "", 2007, 5, 4, 1, 20.0, "01007"),
]


def test_union_of_drifting_types(spark, scratch):
    base = spark.createDataFrame([r + (2001, "f", None) for r in TRICKY], RAW_SCHEMA)
    drifted = base.select(
        *[F.col(c).cast("double").alias(c) if c in ("labor_force", "employed", "unemployed") else
          F.col(c).cast("bigint").alias(c) if c == "year" else F.col(c) for c in base.columns]
    )
    base.write.parquet(f"{scratch}/a")
    drifted.write.parquet(f"{scratch}/b")
    out = parquet.union_drifting(spark, [f"{scratch}/a", f"{scratch}/b"], RAW_SCHEMA)
    assert out.schema == RAW_SCHEMA
    assert out.count() == 2 * len(TRICKY)
    assert out.filter("labor_force = 10 AND year = 2005").count() == 2


def test_union_rejects_fractional_counts(spark, scratch):
    spark.createDataFrame([(1.5,)], "labor_force double").write.parquet(f"{scratch}/frac")
    from pyspark.sql.types import LongType, StructField, StructType

    with pytest.raises(Exception):
        parquet.union_drifting(
            spark, [f"{scratch}/frac"], StructType([StructField("labor_force", LongType())])
        ).collect()


def test_glob_without_match_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        parquet.scan_parquet_glob(spark, f"{scratch}/us_employment_19*.parquet").collect()


def test_publish_chain_twice_gives_same_rows(spark, scratch, small):
    processed = enrich_employment(read_table(spark, small, "raw_employment"), read_table(spark, small, "state_codes"))
    for _ in range(2):
        stored = publish_employment_warehouse(spark, processed, scratch, "pub_ext_t", "pub_stored_t")
    assert stored.columns == PROCESSED_COLUMNS
    assert stored.count() == processed.count()
    assert spark.table("pub_ext_t").count() == processed.count()
    assert stored.filter("year IS NULL").count() == processed.filter("year IS NULL").count()
    parts = spark.sql("SHOW PARTITIONS pub_stored_t").count()
    assert parts == processed.select("year").distinct().count()
