"""The text jobs over a folder of tables, with the parameters they run with in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborpanel.llm.attention_scores import score_documents
from laborpanel.llm.language_id import fold, identify_languages, train_language_model
from laborpanel.llm.merged_counts import count_tokens
from laborpanel.llm.near_duplicates import near_duplicate_components
from laborpanel.llm.quality_rules import apply_quality_rules
from laborpanel.llm.repeated_passages import remove_repeated_passages
from laborpanel.llm.sequence_packing import pack_documents
from laborpanel.llm.source_divergence import audit_sources
from laborpanel.llm.source_mixing import mix_sources
from laborpanel.llm.span_fingerprints import fingerprint_edits
from laborpanel.llm.token_files import read_token_documents, write_token_files
from laborpanel.llm.toxic_passages import score_toxicity, train_toxicity_model
from laborpanel.sources.tables import read_table
from laborpanel.storage import new_run_folder

END_ID = 2
SEQUENCE_TOKENS = 1024
REPEATED_WORDS = 20
LONGEST_DOCUMENT = 2048
TOXIC_FROM = 0.7


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edits."""
    return fingerprint_edits(read_table(spark, folder, "documents"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to a token file and read back."""
    path = new_run_folder(spark, "token-file")
    documents = read_table(spark, folder, "documents")
    write_token_files(documents, path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return read_token_documents(spark, path)


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    documents = read_table(spark, folder, "documents")
    return pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 20 words that occurred earlier, kept words as a digest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"), REPEATED_WORDS)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return kept.select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256")
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The component of similar texts that each document belongs to."""
    return near_duplicate_components(read_table(spark, folder, "documents"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on each document, trusting those labelled as good."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return apply_quality_rules(read_table(spark, folder, "documents"), trusted)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document."""
    return mix_sources(read_table(spark, folder, "documents")).drop("whole", "part")


def language_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learnt from six sevenths of them."""
    documents = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    return score_documents(documents, held_out, tokenizer_file("byte_bpe_50k.json"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document."""
    documents = read_table(spark, folder, "documents")
    return count_tokens(documents, tokenizer_file("word_bpe_49k.json"), LONGEST_DOCUMENT)


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train_language_model(documents.where(~held_out))
    named = identify_languages(documents.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of two thirds of them."""
    documents = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(documents, train_toxicity_model(documents, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def source_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each off."""
    return audit_sources(read_table(spark, folder, "documents"))
