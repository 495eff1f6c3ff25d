"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept, works on all of them, and returns
documents again; the last returns the packed sequences. ``run`` writes every stage's result to the
shared folder, so a stopped run leaves whole stages behind and a lost executor repeats only tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpanel.llm import jobs
from laborpanel.llm.components import stored
from laborpanel.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from laborpanel.llm.near_duplicates import near_duplicate_components
from laborpanel.llm.quality_rules import words_of
from laborpanel.llm.repeated_passages import remove_repeated_passages
from laborpanel.llm.row_ids import with_row_ids
from laborpanel.llm.sequence_packing import pack_documents
from laborpanel.llm.source_mixing import mix_sources
from laborpanel.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language; name the language where it is missing.

    Where no document names a language to learn from, those with letters stay as they are.
    """
    model = train_language_model(docs)
    named = identify_languages(docs, model)
    if model.families.classes:
        named = named.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.coalesce("lang", "lang_pred"))
    else:
        named = named.where(F.col("text").rlike("\\p{L}"))
    return named.select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id.

    Rows with equal ids, or without one, are documents of their own.
    """
    rows = with_row_ids(docs)
    groups = near_duplicate_components(rows.select(F.col("row_id").alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left.

    Rows that repeat an id, or have none, come after all others.
    """
    rows = with_row_ids(docs)
    texts = rows.select(F.col("row_id").alias("doc_id"), "text")
    cut = remove_repeated_passages(texts, jobs.REPEATED_WORDS).where("n_words > n_removed")
    return (
        cut.select(F.col("doc_id").alias("row_id"), "text")
        .join(rows.select("row_id", "doc_id", "lang", "source"), "row_id")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(COLUMNS)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents as often as their source's target asks, the last time perhaps in part."""
    rows = with_row_ids(docs)
    taken = mix_sources(rows.select(F.col("row_id").alias("doc_id"), "text", "source")).where("taken > 0")
    taken = taken.select(F.col("doc_id").alias("row_id"), "size", "whole", "part")
    leading = F.concat_ws(" ", F.slice(words_of(F.col("text")), F.lit(1), F.col("part").cast("int")))
    last = F.col("copy") > F.col("whole")
    return (
        rows.join(taken, "row_id")
        .withColumn("copies", F.col("whole") + (F.col("part") > 0).cast("int"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .withColumn("text", F.when(last & (F.col("part") < F.col("size")), leading).otherwise(F.col("text")))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(COLUMNS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into training sequences."""
    return pack_documents(
        docs, jobs.tokenizer_file("byte_bpe_50k.json"), jobs.END_ID, jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("languages", name_languages),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
