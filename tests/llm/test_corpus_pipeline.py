"""Every stage of the corpus pipeline on made-up documents with missing and repeated ids."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline
from laborpanel.llm.row_ids import with_row_ids

DRAW = np.random.default_rng(2)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(n: int) -> str:
    return " ".join("".join(DRAW.choice(list("aeiobdklmnrst"), DRAW.integers(2, 8))) for _ in range(n))


ONE, TWO, THREE, LONG = _prose(80), _prose(90), _prose(100), _prose(30_000)
PASSAGE = " ".join(ONE.split()[10:50])
# Rows with id 5 are the same document twice and another one; two documents have no id.
ROWS = [(5, ONE), (5, ONE), (5, TWO), (None, THREE), (None, ONE + " more"), (1, LONG), (2, None), (3, "12 ?"), (4, "")]
ROWS = [(i, t, "en" if k % 2 else None, "ab"[k % 2], len(t or "")) for k, (i, t) in enumerate(ROWS)]


def _stage(spark, stage, rows) -> list:
    return stage(spark, spark.createDataFrame(rows, COLUMNS), "").collect()


def _texts(rows) -> Counter:
    return Counter((r["doc_id"], r["text"]) for r in rows)


def test_row_ids_are_unique_and_keep_the_first_doc_id(spark):
    rows = with_row_ids(spark.createDataFrame(ROWS, COLUMNS)).collect()
    ids = [r["row_id"] for r in rows]
    assert len(set(ids)) == len(ROWS) and {1, 2, 3, 4, 5} <= set(ids)
    assert all(r["row_id"] in (r["doc_id"], None) or r["row_id"] > 5 for r in rows)


def test_languages_drops_only_documents_without_letters(spark):
    kept = _stage(spark, pipeline.name_languages, ROWS)
    assert _texts(kept) == Counter((i, t) for i, t, *_ in ROWS[:6]) and all(r["lang"] == "en" for r in kept)
    unnamed = [(i, t, None, s, n) for i, t, _, s, n in ROWS]
    assert _texts(_stage(spark, pipeline.name_languages, unnamed)) == _texts(kept)


def test_near_duplicates_keep_one_row_of_each_group(spark):
    kept = _texts(_stage(spark, pipeline.keep_one_of_each, ROWS))
    assert kept == Counter([(5, ONE), (5, TWO), (None, THREE), (1, LONG), (2, None), (3, "12 ?"), (4, "")])


def test_repeats_are_cut_once_and_rows_do_not_multiply(spark):
    rows = [(5, ONE), (5, TWO + " " + PASSAGE), (None, PASSAGE + " " + THREE), (1, LONG), (9, PASSAGE), (2, None)]
    kept = _stage(spark, pipeline.cut_repeats, [(i, t, "en", "a", 0) for i, t in rows])
    found = Counter((r["doc_id"], " ".join(r["text"].split())) for r in kept)
    assert found == Counter([(5, ONE), (5, TWO), (None, THREE), (1, LONG)])
    assert all(r["n_chars"] == len(r["text"]) for r in kept)


def test_mix_takes_each_row_no_more_than_twice(spark):
    kept = _stage(spark, pipeline.mix, [(5, ONE, "en", "a", 0), (5, TWO, "en", "a", 0), (None, THREE, "en", "b", 0)])
    words = Counter()
    for row in kept:
        name = next(n for n, text in (("one", ONE), ("two", TWO), ("three", THREE)) if text.startswith(row["text"]))
        words[name] += len(row["text"].split())
    assert words["one"] <= 160 and words["two"] <= 180 and words["three"] <= 200
    assert sum(words.values()) == pytest.approx(1.5 * 270, rel=0.1)


def test_the_whole_pipeline_runs_on_odd_and_on_no_documents(spark, scratch):
    for name, rows in (("odd", ROWS), ("empty", [])):
        spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/{name}/documents.parquet")
        packed = pipeline.run(spark, f"{scratch}/{name}").collect()
        assert bool(packed) == bool(rows)
        fill = Counter()
        for piece in packed:
            fill[piece["sequence_id"]] += piece["length"]
        assert all(n <= 1024 for n in fill.values())
