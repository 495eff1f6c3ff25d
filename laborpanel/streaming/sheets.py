"""Continuous workbook ingest with Structured Streaming.

Decoded grids land as Parquet files in a landing folder, one file per workbook (under
``file=<name>/`` folders), and arrive in any order and any number of batches. A file stream
source picks them up; its checkpoint records which files each micro-batch took, so after a stop
the query resumes exactly where it was, without losing or repeating a file.

Each micro-batch holds whole workbooks, so the per-file trimming of the batch ingest applies
unchanged inside ``foreachBatch``. Output is written with dynamic partition overwrite on
``(period, load_batch)``: a micro-batch replayed after a failure rewrites its own partitions
instead of appending a second copy, which makes the sink exactly-once.

A workbook may land again, revised. Its rows count once: each micro-batch lists the workbooks it
loaded, and readers take a workbook's rows from its latest load only. Where both landed in one
micro-batch, the file that was written last is taken.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborpanel.plans.ingest import ingest_employment_sheets, skipped_files
from laborpanel.schemas import GRID_SCHEMA, INGEST_COLUMNS

log = logging.getLogger(__name__)


# Landed bytes in a micro-batch unless the caller limits its files; a batch is kept while it is written.
# Workbooks are small, and every micro-batch takes some seconds however few it holds.
BYTES_PER_TRIGGER = 128 << 20


def _loads(raw_zone: str) -> str:
    """Where the workbooks loaded by each micro-batch are listed."""
    return f"{raw_zone}_loads"


def newest_landing(grid: DataFrame) -> DataFrame:
    """Rows of each workbook's newest landed file, where it landed several times (``landed``)."""
    newest = grid.groupBy("file").agg(F.max("landed").alias("landed"))
    return grid.join(newest, ["file", "landed"], "left_semi").drop("landed")


def _write_batch(raw_zone: str, quarantine: str, skipped: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # the micro-batch (bounded by the trigger size) feeds four writes; keep it for them
        batch.persist()
        try:
            grid = newest_landing(batch)
            rows, bad = ingest_employment_sheets(grid)
            tag = F.lit(batch_id).cast("bigint").alias("load_batch")
            for df, path, parts in (
                (rows, raw_zone, ("period", "load_batch")),
                (bad, quarantine, ("load_batch",)),
                (skipped_files(grid), skipped, ("load_batch",)),
                # last, so that a workbook's earlier rows count until the new ones are there
                (grid.select("file").distinct(), _loads(raw_zone), ("load_batch",)),
            ):
                (
                    df.select("*", tag)
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy(*parts)
                    .parquet(path)
                )
        finally:
            batch.unpersist()

    return write


def start_sheet_ingest(
    spark: SparkSession,
    landing: str,
    raw_zone: str,
    quarantine: str,
    skipped: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the continuous ingest of the grids in ``landing`` into ``raw_zone``.

    With ``available_now`` the query processes every file present and stops (a scheduled run);
    otherwise it keeps running and picks up files as they land. A micro-batch takes files up to
    ``BYTES_PER_TRIGGER``, or ``max_files_per_trigger`` of them where that is given.
    """
    reader = spark.readStream.schema(GRID_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    landed = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("landed")
    grids = reader.parquet(landing).select("*", landed)
    writer = (
        grids.writeStream.foreachBatch(_write_batch(raw_zone, quarantine, skipped))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds"
    )
    return writer.start()


def read_ingested(spark: SparkSession, raw_zone: str) -> DataFrame:
    """The raw zone written by the stream, in the batch ingest's columns, each workbook's latest load."""
    loads = spark.read.schema("file string, load_batch long").parquet(_loads(raw_zone))
    latest = loads.groupBy("file").agg(F.max("load_batch").alias("load_batch"))
    return spark.read.parquet(raw_zone).join(latest, ["file", "load_batch"], "left_semi").select(*INGEST_COLUMNS)
