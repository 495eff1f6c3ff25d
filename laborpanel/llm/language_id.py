"""Naming the language of documents in two steps: the family, then the language within it.

Texts become vectors of hashed runs of one to three letters. Linear support vector machines tell
families apart, and for each family one machine per pair of its languages tells those apart, so
that closely related languages are separated by what distinguishes them, not by what sets them off
from the rest. They are trained on a bounded number of labelled documents per language.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborpanel.llm.batches import text_slices
from laborpanel.llm.hashed_words import mix

# Languages by family; one that is not listed forms a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "turkic": "az kk ky tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv ms tl",
}
FEATURES = 2_048
# Labelled documents per language that training looks at.
TRAINING_DOCUMENTS = 300
UNDETERMINED = "und"


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), dtype=bool, count=0x110000)


def letter_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of hashed letter runs, and how many letters each text has.

    Case is ignored, and anything between letters counts as one gap.
    """
    lowered = [text.lower() for text in texts]
    raw = "\n".join(lowered).encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(raw, dtype="<u4")
    ends = np.cumsum([len(text) + 1 for text in lowered])
    letter = _is_letter()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one gap after each word
    place = np.flatnonzero(keep)
    owner = np.searchsorted(ends, place, side="right")
    letters = np.bincount(owner[letter[place]], minlength=len(texts))
    symbols = np.where(letter[place], points[place], 0).astype(np.uint64)
    counts = np.zeros((len(texts), FEATURES), dtype=np.float32)
    run = np.zeros(len(symbols), dtype=np.uint64)
    for length in range(1, 4):
        end = len(symbols) - length + 1
        if end <= 0:
            break
        run = run[:end] * np.uint64(0x110000) + symbols[length - 1 :]
        inside = owner[:end] == owner[length - 1 :]
        slot = (mix(run + np.uint64(length)) % np.uint64(FEATURES)).astype(np.int64)
        cell = owner[:end][inside] * FEATURES + slot[inside]
        counts += np.bincount(cell, minlength=counts.size).reshape(counts.shape)
    counts = np.sqrt(counts)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9), letters


def train_svm(vectors: np.ndarray, positive: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights, the bias last, of a linear SVM with squared hinge loss, both classes weighed alike."""
    inputs = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
    sign = np.where(positive, 1.0, -1.0)
    share = cost / np.where(positive, positive.sum(), (~positive).sum())
    weights = np.zeros(inputs.shape[1])
    ahead, step = weights, 1 / (1 + 8 * cost)
    for turn in range(300):  # accelerated gradient descent
        slack = np.maximum(0, 1 - sign * (inputs @ ahead))
        following = ahead - step * (ahead - 2 * inputs.T @ (share * sign * slack))
        ahead = following + turn / (turn + 3) * (following - weights)
        weights = following
    return weights


class LanguageModel:
    """One-versus-one machines between families, and between the languages of each family."""

    def __init__(self, vectors: np.ndarray, languages: list[str]):
        by_language = {x: name for name, members in FAMILIES.items() for x in members.split()}
        languages = np.array(languages, dtype=object)
        families = np.array([by_language.get(x, x) for x in languages], dtype=object)
        self.families = _Votes(vectors, families)
        self.within = {
            name: _Votes(vectors[families == name], languages[families == name])
            for name in self.families.classes
        }

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each vector and a confidence from 0 to 1.

        A model that has seen no language finds all of them undetermined.
        """
        if not self.families.classes:
            return np.full(len(vectors), UNDETERMINED, dtype=object), np.zeros(len(vectors))
        family, score = self.families.decide(vectors)
        language = np.empty(len(vectors), dtype=object)
        for name in set(family):
            mine = np.flatnonzero(family == name)
            language[mine], sure = self.within[name].decide(vectors[mine])
            score[mine] = np.minimum(score[mine], sure)
        return language, score


class _Votes:
    def __init__(self, vectors: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(itertools.combinations(range(len(self.classes)), 2))
        machines = []
        for a, b in self.pairs:
            mine = (labels == self.classes[a]) | (labels == self.classes[b])
            machines.append(train_svm(vectors[mine], labels[mine] == self.classes[a]))
        self.weights = np.array(machines).reshape(len(self.pairs), vectors.shape[1] + 1)

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with the most votes, the larger sum of margins breaking ties."""
        names = np.array(self.classes, dtype=object)
        if not self.pairs:
            return names[np.zeros(len(vectors), dtype=int)], np.ones(len(vectors))
        sure = np.zeros((len(vectors), len(names), len(names)))
        for (a, b), weights in zip(self.pairs, self.weights):
            chance = 1 / (1 + np.exp(-3 * (vectors @ weights[:-1] + weights[-1])))
            sure[:, a, b], sure[:, b, a] = chance, 1 - chance
        best = ((sure > 0.5).sum(axis=2) + sure.mean(axis=2)).argmax(axis=1)
        mine = sure[np.arange(len(vectors)), best]
        mine[np.arange(len(vectors)), best] = 1
        return names[best], mine.min(axis=1)


def train_language_model(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """A model from ``labelled`` (``doc_id``, ``text``, ``lang``).

    At most ``per_language`` documents of each language are used, picked by hashed id; what
    reaches the driver is one vector of fixed size for each of them. Rows without a language or
    without letters are passed over. Without any usable row, the model names no language.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, chars=1_000_000):
            found, letters = letter_vectors(texts)
            packed = pa.array([v.tobytes() if n else None for v, n in zip(found, letters)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows["lang"], packed], names=["lang", "vector"])

    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    picked = (
        usable.select("doc_id", "lang", F.row_number().over(by_hash).alias("nth"))
        .where(F.col("nth") <= per_language)
        .select("doc_id", "lang")
        .distinct()
    )
    # Only ids are ranked; the texts of these few, a bounded number per language, follow.
    picked = usable.join(F.broadcast(picked), ["doc_id", "lang"]).select("lang", "text")
    rows = picked.mapInArrow(vectors, "lang string, vector binary").where("vector is not null").collect()
    inputs = np.array([np.frombuffer(r["vector"], np.float32) for r in rows]).reshape(-1, FEATURES)
    return LanguageModel(inputs, [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, read from ``text`` alone.

    A NULL text, or one without letters, is ``und`` with score 0. All columns are kept; columns
    named ``lang_pred`` or ``score`` are replaced.
    """
    rest = docs.drop("lang_pred", "score")
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, chars=1_000_000):
            vectors, letters = letter_vectors(texts)
            language, score = held.value.predict(vectors)
            language[letters == 0], score[letters == 0] = UNDETERMINED, 0.0
            columns = [*rows.columns, pa.array(language, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, "lang_pred", "score"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType([*rest.schema.fields, *added])
    return rest.mapInArrow(predict, schema)


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number from the id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
