"""Schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A decoded workbook: one row per sheet row, ``row_no`` 0 being the header row.
GRID_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("row_no", IntegerType()),
        StructField("cells", ArrayType(StringType())),
    ]
)

# The ten columns every raw-zone row carries, in table order.
RAW_CORE_FIELDS = [
    StructField("LAUS_code", StringType()),
    StructField("state_fips", StringType()),
    StructField("county_fips", StringType()),
    StructField("county_state", StringType()),
    StructField("year", IntegerType()),
    StructField("labor_force", LongType()),
    StructField("employed", LongType()),
    StructField("unemployed", LongType()),
    StructField("unemployment_rate", DoubleType()),
    StructField("fips", StringType()),
]
RAW_CORE_SCHEMA = StructType(RAW_CORE_FIELDS)
RAW_CORE_COLUMNS = [f.name for f in RAW_CORE_FIELDS]

# The raw zone as loaded: the core columns plus load lineage.
RAW_SCHEMA = StructType(
    RAW_CORE_FIELDS
    + [
        StructField("period", IntegerType()),
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

MEASURES = ["labor_force", "employed", "unemployed", "unemployment_rate"]
COUNTS = ["labor_force", "employed", "unemployed"]

# Rows produced by the workbook ingest: grid position, the core columns and the workbook's period.
INGEST_SCHEMA = StructType(
    [StructField("file", StringType()), StructField("row_no", IntegerType())]
    + RAW_CORE_FIELDS
    + [StructField("period", IntegerType())]
)
INGEST_COLUMNS = [f.name for f in INGEST_SCHEMA.fields]

# The processed (enriched) table served to the dashboard.
PROCESSED_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("fips", StringType()),
        StructField("state_fips", StringType()),
        StructField("county_fips", StringType()),
        StructField("state", StringType()),
        StructField("state_full", StringType()),
        StructField("county", StringType()),
        StructField("labor_force", LongType()),
        StructField("employed", LongType()),
        StructField("unemployed", LongType()),
        StructField("unemployment_rate", DoubleType()),
    ]
)
PROCESSED_COLUMNS = [f.name for f in PROCESSED_SCHEMA.fields]

STATE_CODES_SCHEMA = StructType(
    [
        StructField("state_abbr", StringType()),
        StructField("state_name", StringType()),
        StructField("state_fips", StringType()),
    ]
)

LOAD_RUNS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("file", StringType()),
        StructField("period", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("rows_written", LongType()),
        StructField("message", StringType()),
    ]
)
