"""Grouping words with their misspellings, one edit apart.

The words of the collection form an acceptor, a minimal automaton that accepts just them. Composed
with a transducer for one edit and with itself, it accepts the pairs of words that are one inserted,
deleted or replaced character apart.

The acceptor is never built whole. Every pair has equal characters before the edit and after it, so
words are partitioned by what they share: their first half, for edits in the second, or their second
half, for edits in the first. A partition is one initial state of its task's acceptor, and pairs are
enumerated from there. Partitions with too many words are halved again by the same rule, until an
edit can only be at one place.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpanel.llm.batches import text_slices
from laborpanel.llm.components import stored

LEAST_LETTERS, LEAST_COUNT = 6, 5
# How many times as frequent a word must be to count as another's right form.
TIMES = 5
# Words compared in one partition, and words in the acceptor of one task at a time.
PARTITION_WORDS, ACCEPTOR_WORDS = 2_000, 50_000
# Letters between head and tail; longer middles are halved too.
LONGEST_MIDDLE = 64
_WORDS_AT_ONCE = 500_000
_KEYS = ["length", "first", "last", "head", "tail"]


def count_words(docs: DataFrame, least_letters: int) -> DataFrame:
    """``(word, n)``: runs of at least ``least_letters`` Latin letters, A-Z taken as a-z."""
    run = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for _, texts in text_slices(batches):
            for text in texts:
                found.update(run.findall(text.encode().lower().decode()))
            if len(found) > _WORDS_AT_ONCE:
                yield handed_on(found)
                found = Counter()
        yield handed_on(found)

    def handed_on(found: Counter) -> pa.RecordBatch:
        columns = [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """A minimal acyclic automaton with several initial states, one per partition.

    States are numbers; equal ones, with the same transitions and acceptance, are one state.
    """

    def __init__(self):
        self.transitions: list[dict[str, int]] = []
        self.accepts: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._shared: dict[tuple[int, int], list[str]] = {}

    def add(self, words: Iterable[str]) -> int:
        """The initial state of a partition that accepts ``words``, those with equal beginnings side by side."""
        open_states: list[tuple[str, dict[str, int], bool]] = [("", {}, False)]
        path = ""
        for word in words:
            same = 0
            while same < min(len(path), len(word)) and path[same] == word[same]:
                same += 1
            self._close(open_states, same)
            open_states += [(letter, {}, False) for letter in word[same:]]
            letter, transitions, _ = open_states[-1]
            open_states[-1] = (letter, transitions, True)
            path = word
        self._close(open_states, 0)
        return self._state(open_states[0])

    def _close(self, open_states: list, length: int) -> None:
        while len(open_states) > length + 1:
            done = open_states.pop()
            open_states[-1][1][done[0]] = self._state(done)

    def _state(self, state: tuple[str, dict[str, int], bool]) -> int:
        _, transitions, accepts = state
        key = (accepts, *transitions.items())
        if key not in self._known:
            self._known[key] = len(self.transitions)
            self.transitions.append(transitions)
            self.accepts.append(accepts)
        return self._known[key]

    def shared(self, one: int, other: int) -> list[str]:
        """What both states accept."""
        key = (one, other) if one < other else (other, one)
        if key not in self._shared:
            found = [""] if self.accepts[one] and self.accepts[other] else []
            others = self.transitions[other]
            for letter, state in self.transitions[one].items():
                if letter in others:
                    found += [letter + rest for rest in self.shared(state, others[letter])]
            self._shared[key] = found
        return self._shared[key]

    def one_edit_apart(self, initial: int, at_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs that the composition accepts from ``initial``, the shorter word first.

        Each comes once. Letters added to the end of a word count only with ``at_end``.
        """
        waiting = [("", initial)]
        while waiting:
            before, state = waiting.pop()
            steps = list(self.transitions[state].items())
            for i, (letter, to) in enumerate(steps):
                for other, aside in steps[:i]:
                    for rest in self.shared(to, aside):
                        yield before + other + rest, before + letter + rest
                for rest in self.shared(state, to):
                    # A letter beside its like is taken to be added after it.
                    if rest[:1] != letter and (rest or at_end):
                        yield before + rest, before + letter + rest
                waiting.append((before + letter, to))


def _partitioned(words: DataFrame) -> DataFrame:
    """Every word with the partitions it belongs to, none of them with more words than a task takes.

    A partition holds words of ``length`` letters and of one more. They share the first ``first``
    letters (``head``) and all after the place ``last`` (``tail``), so that the edit lies between.
    """

    def halved(rows: DataFrame) -> DataFrame:
        middle = F.floor((F.col("first") + F.col("last")) / 2).cast("int")
        halves = F.array(
            F.struct(F.col("first").alias("first"), middle.alias("last")),
            F.struct(middle.alias("first"), F.col("last").alias("last")),
        )
        rows = rows.select("word", "n", "length", F.inline(halves))
        behind = F.greatest(F.col("length") - F.col("last"), F.lit(0))
        return rows.withColumn("head", F.expr("left(word, first)")).withColumn("tail", F.right("word", behind))

    letters = F.length("word")
    rows = words.withColumn("length", F.explode(F.array(letters, letters - 1))).withColumn("first", F.lit(0))
    rows = rows.withColumn("last", F.col("length") + 1)
    ready, open_partition = None, (F.col("last") - F.col("first") > 1) & (
        (F.col("words") > PARTITION_WORDS) | (F.col("last") - F.col("first") > LONGEST_MIDDLE)
    )
    while True:
        sized = stored(
            halved(rows).withColumn("words", F.count("*").over(Window.partitionBy(_KEYS))).where("words > 1"),
            "word-partitions",
        )
        done = sized.where(~open_partition)
        ready = done if ready is None else ready.union(done)
        rows = sized.where(open_partition)
        if rows.isEmpty():
            return ready.drop("words")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs of ``words`` (``word``, ``n``) one edit apart, both ways."""

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acceptor, added = Acceptor(), 0
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in [*_KEYS, "word", "n"])))
        out: list[tuple[str, str, int]] = []
        for (length, _, last, head, tail), partition in itertools.groupby(rows, lambda row: row[:5]):
            begin, end = len(head), len(tail)
            counts = {word[begin : len(word) - end]: n for *_, word, n in partition}
            initial = acceptor.add(counts)
            for one, other in acceptor.one_edit_apart(initial, at_end=last > length):
                if len(one) == length - begin - end:  # two longer words meet in a partition of their own
                    words = head + one + tail, head + other + tail
                    out += [(*words, counts[other]), (*words[::-1], counts[one])]
            added += len(counts)
            if added > ACCEPTOR_WORDS:
                yield handed_on(out)
                acceptor, added, out = Acceptor(), 0, []
        yield handed_on(out)

    def handed_on(out: list[tuple[str, str, int]]) -> pa.RecordBatch:
        columns = list(zip(*out)) or [[], [], []]
        types = [pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["word", "near", "near_n"]
        )

    return (
        _partitioned(words)
        .repartition(*_KEYS)
        .sortWithinPartitions(*_KEYS, "word")
        .select(*_KEYS, "word", "n")
        .mapInArrow(compose, "word string, near string, near_n long")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``form`` from each word ends.

    Every step leads to a more frequent word, so the paths end; each turn doubles what is followed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(on, "root", "left_semi").isEmpty():
            return roots
        roots = stored(
            roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms"
        )


def group_spelling_variants(
    docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES
) -> DataFrame:
    """Every word of ``docs`` (``text``) with the word that it is probably a variant of.

    Words are runs of ``least_letters`` or more Latin letters with or without accents, A-Z taken as
    a-z, that occur at least ``least_count`` times in all texts. Returns ``word, n, form, root,
    n_near, form_n``: ``n_near`` words are one inserted, deleted or replaced letter away, and ``form``
    is the most frequent of them, the first in code-point order among equals, if it is ``times`` as
    frequent as the word. ``root`` is where following ``form`` ends, else the word itself.

    NULL and empty texts have no words; texts of any length are read whole, repeated rows count
    each time, and other columns are ignored.
    """
    words = stored(count_words(docs, least_letters).where(F.col("n") >= least_count), "words")
    best = (
        near_words(words)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near").alias("near"))).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    )
    right = F.col("near_n") >= times * F.col("n")
    judged = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.when(right, F.col("near")).alias("form"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(right, F.col("near_n")).alias("form_n"),
        ),
        "judged-words",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n"
    )
