"""Publishing the processed table: lake copy, compaction, external table, stored table.

Each step passes the location or table name it made to the next one, so the chain cannot drift
apart (the upload target, the registered folder and the selected table are the same objects).
Every step replaces what it owns, so publishing twice leaves the same rows, not twice as many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborpanel.plans.enrich import enrich_employment
from laborpanel.schemas import PROCESSED_COLUMNS
from laborpanel.sinks.catalog import register_external_table, replace_table_as_select
from laborpanel.sinks.files import compact_parquet, publish_dataset
from laborpanel.sources.tables import read_table
from laborpanel.storage import new_run_folder

DATASET_NAME = "us_employment"


def publish_employment_warehouse(
    spark: SparkSession,
    processed: DataFrame,
    lake_uri: str,
    external_table: str,
    stored_table: str,
    files: int | None = None,
) -> DataFrame:
    """Processed rows to a stored table partitioned by year; returns the stored table read back.

    1. write the processed dataset to the lake's processed zone;
    2. compact it into ``files`` files, or as many as its size asks for, at a sibling location (row count preserved);
    3. register ``external_table`` over the compacted files;
    4. replace ``stored_table`` from the external table, partitioned by year (NULL years form
       their own partition).
    """
    location = publish_dataset(processed, lake_uri, "processed", DATASET_NAME)
    compacted = compact_parquet(spark, location, f"{location}_compacted", files)
    external = register_external_table(spark, external_table, compacted)
    return replace_table_as_select(
        external, stored_table, partition_by=("year",), columns=PROCESSED_COLUMNS
    )


def publish_employment_warehouse_job(spark: SparkSession, tables: str) -> DataFrame:
    processed = enrich_employment(
        read_table(spark, tables, "raw_employment"), read_table(spark, tables, "state_codes")
    )
    lake = new_run_folder(spark, "lake")
    suffix = lake.rsplit("-", 1)[-1]
    return publish_employment_warehouse(
        spark, processed, lake, f"employment_external_{suffix}", f"employment_partitioned_{suffix}"
    )
