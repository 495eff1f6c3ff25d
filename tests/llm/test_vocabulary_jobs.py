"""Spelling variants, vocabulary differences and toxic passages against plain restatements."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from laborpanel.llm import quality_rules, source_divergence, spelling_variants, toxic_passages
from laborpanel.llm.quality_rules import apply_quality_rules
from laborpanel.llm.source_divergence import audit_sources, shares_of
from laborpanel.llm.spelling_variants import group_spelling_variants
from laborpanel.llm.toxic_passages import best_passages, score_toxicity, train_toxicity_model

DRAW = np.random.default_rng(9)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
STEMS = ["".join(DRAW.choice(list("abcdeé"), 6)) for _ in range(25)]


def _altered(word: str) -> str:
    at, letter = DRAW.integers(len(word)), DRAW.choice(list("abÀ"))
    return DRAW.choice([word, word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def _text(n: int) -> str:
    return " ".join(_altered(w) + DRAW.choice(["", ",", "'s x", "\n"]) for w in DRAW.choice(STEMS, n))


# Made-up words with slips, odd languages and sources, repeated rows, and texts without words.
TEXTS = [*(_text(n) for n in [5, 40, 300, 80, 5, 900, 60, 60]), "a" * 300, None, "", " \t\n", "12 .. ??", "Ärger ärger 日本"]
TEXTS += [TEXTS[1], TEXTS[2], "x" * 70 + "yz " + "x" * 70 + "z " + "x" * 69 + "yz"]
TEXTS += [" ".join(["chainab"] + ["chainabc"] * 5 + ["chainabcd"] * 25)]  # a form with a form of its own
ROWS = [(i, t, ["de", "en", None][i % 3], ["b", "a", None, ""][i % 4]) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    # Columns named like results must not get in the way.
    return frame.selectExpr("*", "'x' as word", "1 as n", "2 as score", "'y' as item").repartition(3).cache()


def _variants(texts: list[str | None], least: int) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]{6,}", (t or "").translate(LOWER)))
    counts = {w: n for w, n in counts.items() if n >= least}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    beside = {w: [o for o in counts if abs(len(w) - len(o)) < 2 and near(w, o)] for w in counts}
    form = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in beside.items() if o}
    form = {w: f for w, f in form.items() if counts[f] >= 5 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, n, form.get(word), root, len(beside[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("partition", [2_000, 3])
def test_spelling_variants_are_all_words_one_edit_apart(docs, monkeypatch, partition):
    monkeypatch.setattr(spelling_variants, "PARTITION_WORDS", partition)
    found = group_spelling_variants(docs, least_count=1).collect()
    expected = _variants(TEXTS, 1)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert any(row["root"] != row["form"] for row in found if row["form"])


def _audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    held, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= least]
        sources = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def apart(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        usual = shares(sum(sources.values(), Counter()))
        by_source = {s: shares(c) for s, c in sources.items()}
        for one, p in by_source.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o) for o, q in by_source.items() if o != one]
            terms = [(-apart(p[t], usual[t]), t) for t in kept if sources[one][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, one, part, item, -v, rank) for rank, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize(("least", "at_once"), [(3, 200_000), (2, 7), (99, 200_000)])
def test_source_audit_equals_exact_whole_number_arithmetic(docs, monkeypatch, least, at_once):
    monkeypatch.setattr(source_divergence, "ROWS_AT_ONCE", at_once)
    found = audit_sources(docs, least_documents=least, top_terms=4).collect()
    expected = _audit(ROWS, least, 4)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_shares_are_exact_for_large_counts():
    counts = np.array([0, 7, 10**12, 3 * 10**13 - 5])
    total = 3 * 10**13
    exact = [1 + 10**9 * (int(c) + 2) // (total + 2 * 11) for c in counts]
    assert shares_of(counts, total, 11).tolist() == exact


@pytest.mark.parametrize("bitmaps", [8_192, 0])
def test_quality_ratio_is_the_mean_log_ratio_of_hashed_words_and_pairs(spark, monkeypatch, bitmaps):
    monkeypatch.setattr(quality_rules, "MOST_BITMAPS", bitmaps)
    texts = [" ".join(DRAW.choice(STEMS[i % 2 * 12 :][:13], 70)) for i in range(30)]
    ids = [i * 9_000 - 50_000 for i in range(30)]
    rows = [*zip(ids, texts), (ids[1], texts[2]), (None, texts[3]), (7, None), (8, "too short")]
    trusted = [*ids[::4], ids[0], None, 123]

    def bucket(*words: str) -> int:
        seed = 42
        for word in words:
            seed = xxhash.xxh64(word.encode(), seed=seed).intdigest()
        return (seed - (seed >> 63 << 64)) % 512

    grams = []
    for _, text in rows:
        words = (text or "").split()
        grams.append([*map(bucket, words), *map(bucket, words, words[1:])])
    raw = Counter(g for found in grams for g in found)
    good = Counter(g for (i, _), found in zip(rows, grams) if i is not None and i in trusted for g in found)
    share = sum(good.values()) / sum(raw.values())
    ratio = {g: np.log((good[g] / share + 20) / (n + 20)) for g, n in raw.items()}
    expected = [(i, np.mean([ratio[g] for g in found]) if found else None) for (i, _), found in zip(rows, grams)]

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in trusted], "doc_id long")
    judged = apply_quality_rules(docs, trusted, buckets=512, least_ratio=0.0).collect()

    def order(row: tuple) -> tuple:
        return (row[0] is None, row[0] or 0, row[1] or 0)

    found = sorted(((r["doc_id"], r["ratio"]) for r in judged), key=order)
    for (doc_id, value), (expected_id, expected_value) in zip(found, sorted(expected, key=order), strict=True):
        assert doc_id == expected_id and value == (expected_value if value is None else pytest.approx(expected_value))
    assert all(r["kept"] == (r["n_words"] >= 50 and not r["base_failed"] and r["ratio"] >= 0) for r in judged)
    assert 0 < sum(r["kept"] for r in judged) < len(rows)


def test_best_passages_are_the_maximal_ones():
    def plain(scores: list[int], offset: int = 0) -> list[tuple[int, int, int]]:
        """The best run, then the same on both sides of it."""
        spans = [(sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not spans or max(spans)[0] <= 0:
            return []
        best, length, start = max((s, n, a) for s, n, a in spans)
        a, b = -start, -start - length
        return [*plain(scores[:a], offset), (offset + a, offset + b, best), *plain(scores[b:], offset + b)]

    for size in (0, 1, 5, 12, 25):
        for _ in range(40):
            # Powers of two with random signs: no two runs have equal sums.
            scores = DRAW.choice([-1.0, 1.0], size) * 2.0 ** DRAW.permutation(size)
            assert best_passages(scores) == plain(scores.tolist())


def test_toxic_documents_are_told_from_others(spark):
    # "glorpig" and its forms stand for insults; all other words are random.
    texts = [" ".join("".join(DRAW.choice(list("mnoprstu"), 5)) for _ in range(60)) for _ in range(400)]
    toxic = [i % 8 == 0 for i in range(400)]
    for i in np.flatnonzero(toxic):
        texts[i] = f"é! {texts[i][:120]} Glorpig{'kxw'[i % 3] * (i % 4)}, glorpigs {texts[i][120:]}"
    rows = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, " ?"), (3, texts[3]), (None, "glorpig")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as toxic")
    labels = spark.createDataFrame([(i, int(x)) for i, x in enumerate(toxic)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = train_toxicity_model(docs.select("doc_id", "text"), labels.where("doc_id < 200"))
    found = score_toxicity(docs, model).collect()
    assert len(found) == len(rows)
    for row in found:
        assert 0 <= row["score"] <= 1
        if row["doc_id"] is not None and row["doc_id"] < 400:
            assert (row["score"] > 0.7) == toxic[row["doc_id"]]
            parts = [texts[row["doc_id"]][p["start"] : p["end"]].lower() for p in row["passages"]]
            assert any("glorpig" in part for part in parts) == toxic[row["doc_id"]]
        elif row["doc_id"] is not None:
            assert row["score"] < 0.5 and row["passages"] == []


def test_toxicity_without_both_labels_scores_nothing(spark, docs):
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    scored = score_toxicity(docs, train_toxicity_model(docs, labels)).collect()
    assert len(scored) == len(ROWS) and all(row["score"] == 0 and row["passages"] == [] for row in scored)
    assert toxic_passages.fit_extremes(np.zeros(3), np.ones(3))[1] > 0


def test_tables_without_rows_give_results_without_rows(spark, docs):
    empty = docs.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert group_spelling_variants(empty).count() == 0
    assert audit_sources(empty).count() == 0
    assert score_toxicity(empty, train_toxicity_model(empty, labels)).count() == 0
