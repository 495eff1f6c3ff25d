"""Finding toxic passages in documents, and how likely each document is to be called toxic.

1. Labelled documents are counted by the words they hold and by the beginnings of those words. A
   word's log odds of coming from a toxic document has a Dirichlet prior whose mean is that of the
   word's beginning, so an inflected or unseen form counts like its relatives.
2. A passage scores the sum of its words' log odds, less a fixed cost per word. One linear scan per
   document finds all passages that can't be made better by growing or shrinking.
3. The best passage of a harmless document follows an extreme-value distribution that depends on its
   length. Fitted to labelled documents, it tells which passages are too good to be chance. What
   these exceed chance by, added up over the document, gives its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.llm.batches import text_slices
from laborpanel.llm.components import stored
from laborpanel.llm.hashed_words import hash_spans, word_bounds

# Labelled documents per label that training looks at.
TRAINING_DOCUMENTS = 6_000
BUCKETS = 1 << 20
# Lengths in bytes of the word beginnings that are counted besides whole words.
BEGINNINGS = (4, 6, 8)
PRIOR, COST = 3.0, 1.5
CERTAIN = 20.0
_WHOLE = 1 << 40
# A-Z become a-z; ASCII characters that aren't letters separate words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_SCHEMA = (
    "doc_id long, score double, n_words long,"
    " passages array<struct<start:int,end:int,excess:double>>"
)
_PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("excess", pa.float64())]))


class _Words:
    """The words of one slice of text, as buckets of their beginnings and of themselves."""

    def __init__(self, texts: list[str]):
        encoded = [text.encode() for text in texts]
        raw = b"\n".join(encoded).translate(_LETTERS)
        self.starts, self.ends = word_bounds(raw)
        lengths = np.array([*BEGINNINGS, _WHOLE])[:, None]
        hashes = hash_spans(raw, self.starts, np.minimum(self.starts + lengths, self.ends))
        level = np.arange(len(lengths), dtype=np.uint64)[:, None]
        self.buckets = ((hashes + level) % np.uint64(BUCKETS)).astype(np.int64)
        self.text_starts = np.cumsum([0] + [len(t) + 1 for t in encoded])
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.encoded = encoded

    def in_characters(self, text: int, runs: list[tuple[int, int, float]]) -> list[dict]:
        """Runs of words of one text (first, last, excess) as places in that text."""
        if not runs:
            return []
        units = np.frombuffer(self.encoded[text], np.uint8)
        characters = np.append(0, np.cumsum((units & 0xC0) != 0x80))
        begin = self.text_starts[text]
        return [
            {
                "start": characters[self.starts[a] - begin],
                "end": characters[self.ends[b] - begin],
                "excess": excess,
            }
            for a, b, excess in runs
        ]

    def documents(self) -> Iterator[tuple[int, slice]]:
        """Each text's number and where its words lie."""
        for i, (a, b) in enumerate(zip(self.first.tolist(), self.first[1:].tolist())):
            yield i, slice(a, b)


def best_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs ``(start, end, sum)`` of ``scores``, in order.

    Every part of such a run adds to it, and no longer run that holds it has that property.
    """
    positive = scores > 0
    if not positive.any():
        return []
    edges = np.append(0, np.flatnonzero(positive[1:] != positive[:-1]) + 1)
    sums = np.add.reduceat(scores, edges).tolist()
    bounds = [*edges.tolist(), len(scores)]
    # Start, end, total before and after, and the last earlier run with a lower total before it.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for run in range(0 if positive[0] else 1, len(sums), 2):
        if run:
            total += sums[run - 1]
        start, before = bounds[run], total
        total += sums[run]
        at = len(found) - 1
        while at >= 0:
            earlier, _, low, high, link = found[at]
            if low < before:
                if high >= total:
                    break
                start, before = earlier, low
                del found[at:]
            at = link
        found.append((start, bounds[run + 1], before, total, at))
    return [(start, end, after - before) for start, end, before, after, _ in found]


def fit_extremes(best: np.ndarray, lengths: np.ndarray) -> tuple[float, float]:
    """``(scale, rate)`` under which ``rate * length * exp(-scale * best)`` has mean 1.

    The likeliest extreme-value distribution for the best passage of texts of these lengths.
    """
    low, high = 1e-3, 50.0
    for _ in range(60):
        scale = (low + high) / 2
        weights = lengths * np.exp(-scale * (best - best.min()))
        if best.mean() - (best * weights).sum() / weights.sum() < 1 / scale:
            low = scale
        else:
            high = scale
    return scale, len(best) / float((lengths * np.exp(-scale * best)).sum())


def fit_chance(excess: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slope and intercept of the log odds of being toxic, by Newton's method."""
    inputs = np.stack([excess, np.ones(len(excess))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        bend = (inputs.T * (chance * (1 - chance))) @ inputs + 0.01 * np.eye(2)
        weights += np.linalg.solve(bend, inputs.T @ (toxic - chance) - 0.01 * weights)
    return weights


@dataclass
class ToxicityModel:
    """Documents with each bucket, by label (``held[1]``: toxic), and how to read passage scores."""

    held: np.ndarray = field(default_factory=lambda: np.zeros((2, BUCKETS), np.float32))
    documents: tuple[int, int] = (0, 0)
    scale: float = 1.0
    rate: float = 1.0
    chance: tuple[float, float] = (0.0, 0.0)

    def word_scores(self, buckets: np.ndarray, own: int | None = None) -> np.ndarray:
        """Log odds of words less their cost; ``own`` leaves out one document with that label."""
        average = self.documents[1] / sum(self.documents)
        share = np.full(buckets.shape[1], average)
        for row in buckets:
            harmless, toxic = self.held[0][row] - (own == 0), self.held[1][row] - (own == 1)
            share = (toxic + PRIOR * share) / (toxic + harmless + PRIOR)
        return np.log(share / (1 - share)) - math.log(average / (1 - average)) - COST

    def excess(self, scores: np.ndarray | float, n_words: int) -> np.ndarray | float:
        """Above 0 where less than one passage so good is expected by chance."""
        return self.scale * scores - math.log(self.rate * max(n_words, 1))

    def total_excess(self, scores: np.ndarray, n_words: int) -> float:
        """What all passages above chance exceed it by, or how far the best stays below.

        Beyond ``CERTAIN``, more doesn't make a document any more toxic.
        """
        excess = self.excess(scores, n_words)
        above = excess[excess > 0]
        return min(above.sum(), CERTAIN) if len(above) else self.excess(scores.max(initial=0.0), n_words)


def _rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_DOCUMENTS
) -> ToxicityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    At most ``per_label`` documents of each label are used, picked by hashed id; counts of fixed size
    and two numbers for each of them reach the driver. Without documents of both labels, the model
    finds nothing.
    """
    by_hash = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.row_number().over(by_hash).alias("nth"))
        .where(F.col("nth") <= per_label)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    # The ids are broadcast: at most per_label for each of the two labels.
    sample = stored(
        docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
        .select("text", "toxic"),
        "labelled-documents",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS), np.int64)
        for rows, texts in text_slices(batches, chars=1_000_000):
            words, labels = _Words(texts), rows["toxic"].to_pylist()
            for i, mine in words.documents():
                held[labels[i]][np.unique(words.buckets[:, mine])] += 1
        used = np.flatnonzero(held.any(axis=0))
        yield _rows({"bucket": pa.array(used), "harmless": pa.array(held[0][used]), "toxic": pa.array(held[1][used])})

    shares = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    documents = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    model = ToxicityModel(documents=(documents.get(0, 0), documents.get(1, 0)))
    if not all(model.documents):
        return model
    counts = (
        sample.mapInArrow(count, "bucket long, harmless long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))
        .toPandas()
    )
    model.held[:, counts["bucket"]] = counts[["harmless", "toxic"]].to_numpy().T

    def measure(model: ToxicityModel, value) -> np.ndarray:
        """``(toxic, value, n_words)`` of each sampled document, scored without its own counts."""
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, texts in text_slices(batches, chars=1_000_000):
                words, out = _Words(texts), []
                for (i, mine), label in zip(words.documents(), rows["toxic"].to_pylist()):
                    buckets = words.buckets[:, mine]
                    found = best_passages(shared.value.word_scores(buckets, label))
                    scores = np.array([score for _, _, score in found])
                    out.append(value(shared.value, scores, buckets.shape[1]))
                yield _rows(
                    {"toxic": rows["toxic"], "value": pa.array(out, pa.float64()), "n_words": pa.array(np.diff(words.first))}
                )

        return sample.mapInArrow(measured, "toxic int, value double, n_words long").toPandas().to_numpy().T

    toxic, best, lengths = measure(model, lambda _, scores, __: scores.max(initial=0.0))
    harmless = toxic == 0
    model.scale, model.rate = fit_extremes(best[harmless], np.maximum(lengths[harmless], 1))
    toxic, excess, _ = measure(model, ToxicityModel.total_excess)
    slope, base = fit_chance(excess, toxic)
    # The sample may hold another share of toxic documents than all labels do.
    base += math.log(shares[1] / shares[0] * model.documents[0] / model.documents[1])
    model.chance = (slope, base)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, n_words, passages`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the chance, from 0 to 1, that the document would be labelled toxic. ``passages``
    lists what isn't there by chance: ``start`` and ``end`` in the text, in characters, and the
    ``excess`` over chance. A text without words, or NULL, has no passages and scores as any
    text without them; a text of any length is read whole. Repeated rows are scored each, and other
    columns are ignored. A model without documents of both labels scores everything 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, texts in text_slices(batches, chars=1_000_000):
            words = _Words(texts)
            chances, passages = np.zeros(len(texts)), [[] for _ in texts]
            scores = model.word_scores(words.buckets) if all(model.documents) else None
            for i, mine in words.documents() if scores is not None else ():
                n_words, found = mine.stop - mine.start, best_passages(scores[mine])
                sums = np.array([total for _, _, total in found])
                above = [
                    (mine.start + start, mine.start + end - 1, excess)
                    for (start, end, _), excess in zip(found, model.excess(sums, n_words))
                    if excess > 0
                ]
                passages[i] = words.in_characters(i, above)
                slope, base = model.chance
                chances[i] = 1 / (1 + math.exp(-slope * model.total_excess(sums, n_words) - base))
            yield _rows(
                {
                    "doc_id": rows["doc_id"],
                    "score": pa.array(chances),
                    "n_words": pa.array(np.diff(words.first)),
                    "passages": pa.array(passages, _PASSAGES),
                }
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(score, _SCHEMA)
