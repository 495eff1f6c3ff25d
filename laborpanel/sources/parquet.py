"""Parquet readers for the raw zone: glob scans and unions of files whose types drifted."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)


def scan_parquet_glob(spark: SparkSession, *globs: str) -> DataFrame:
    """All Parquet files matching the globs as one table, columns matched by name.

    A pattern that matches nothing is an error (Spark raises ``PATH_NOT_FOUND``), never an
    empty result.
    """
    if not globs:
        raise ValueError("no path pattern given")
    return spark.read.parquet(*globs)


def _to_target(c: Column, source, target, name: str) -> Column:
    integral = (IntegerType, LongType, ShortType)
    if isinstance(target, integral) and isinstance(source, (DoubleType, FloatType)):
        # a per-file type guess turned whole numbers into doubles; anything fractional is an error
        whole = c.isNull() | (c == F.floor(c))
        checked = F.when(
            whole, c
        ).otherwise(F.raise_error(F.lit(f"column {name}: value is not a whole number")))
        return checked.cast(target)
    return c.cast(target)


TYPES_SCHEMA = "path string, columns string, written_at timestamp"


def recorded_types(spark: SparkSession, types: str, paths: Sequence[str]) -> dict[str, StructType]:
    """Column types of those of ``paths`` that are in the list at ``types``, as last written."""
    wanted = spark.createDataFrame([(p,) for p in paths], "path string")
    listed = spark.read.schema(TYPES_SCHEMA).parquet(types).join(wanted, "path", "left_semi")
    latest = listed.groupBy("path").agg(F.max_by("columns", "written_at").alias("columns"))
    return {row["path"]: StructType.fromJson(json.loads(row["columns"])) for row in latest.collect()}


def union_drifting(
    spark: SparkSession, paths: Sequence[str], schema: StructType, types: str | None = None
) -> DataFrame:
    """Union of Parquet datasets whose column types differ, cast to one target schema by name.

    Spark cannot merge, for example, a BIGINT and a DOUBLE column across files in one scan, so
    paths are grouped by their own schema (read from the footers) and each group is scanned once
    under its own types, cast to ``schema`` and unioned by name. The number of scans is the number
    of distinct file schemas, not the number of files.

    ``types`` is the list that ``sinks.files.write_recorded`` keeps. One job reads the types of all
    listed paths from it; only paths that it lacks are opened one by one.
    """
    known = recorded_types(spark, types, paths) if types else {}
    groups: dict[str, list[str]] = defaultdict(list)
    schemas: dict[str, StructType] = {}
    for p in paths:
        s = known.get(p) or spark.read.parquet(p).schema
        key = s.json()
        groups[key].append(p)
        schemas[key] = s
    parts = []
    for key, group in groups.items():
        src = {f.name: f.dataType for f in schemas[key].fields}
        df = spark.read.schema(schemas[key]).parquet(*group)
        cols = []
        for f in schema.fields:
            if f.name in src:
                cols.append(_to_target(F.col(f.name), src[f.name], f.dataType, f.name).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        parts.append(df.select(*cols))
    if not parts:
        raise ValueError("no paths given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
