"""A number of its own for every row, where ``doc_id`` may be missing or repeat."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpanel.llm.components import stored

_PLACE = ["row_file", "row_index"]


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with column ``row_id``, which no two rows share.

    It is the ``doc_id`` itself for the first row that has it. Further rows with that ``doc_id``, and
    rows without one, get numbers above all others. Rows are told apart by their place in the Parquet
    files of ``docs``; a table that isn't read from Parquet is stored first.
    """

    def placed(docs: DataFrame) -> DataFrame:
        place = [F.col("_metadata.file_path").alias(_PLACE[0]), F.col("_metadata.row_index").alias(_PLACE[1])]
        return docs.select("*", *place)

    try:
        rows = placed(docs)
    except AnalysisException:
        rows = placed(stored(docs, "documents"))
    ids = rows.select("doc_id", *_PLACE)
    own = F.struct(*_PLACE)
    firsts = ids.where("doc_id is not null").groupBy("doc_id").agg(F.min(own).alias("first"))
    further = ids.join(firsts, "doc_id", "left").where(F.col("first").isNull() | (F.col("first") != own))
    last = ids.agg(F.max("doc_id")).first()[0] or 0
    further = stored(
        further.select(*_PLACE, (F.lit(last + 1) + F.monotonically_increasing_id()).alias("further_id")), "row-ids"
    )
    if further.isEmpty():
        return rows.drop(*_PLACE).withColumn("row_id", F.col("doc_id"))
    numbered = rows.join(further, _PLACE, "left").drop(*_PLACE)
    return numbered.withColumn("row_id", F.coalesce("further_id", "doc_id")).drop("further_id")
