"""Counting tokens by merging symbols in numpy, without building the tokens.

Byte-pair encoding replaces the pair of neighbours with the lowest rank until no ranked pair is
left. Here many pre-tokens lie end to end in one array, and in each round every one of them merges
its own lowest-ranked pair at once; the symbols that are left are the tokens. The tokenizer file
gives the normalizer, the splitting into pre-tokens, the vocabulary and the ranks.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpanel.llm.batches import text_slices

# Distinct words whose counts a worker keeps.
KEPT_WORDS = 600_000
_WHITE_SPACE = re.compile(
    "[\t-\r \x85\xa0  -     　]+"
)
_UNRANKED = np.iinfo(np.int64).max


class TokenCounter:
    """Counts tokens of whole texts for a BPE tokenizer that drops white space between words."""

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        model = json.loads(tokenizer.to_str())["model"]
        self._suffix = model["end_of_word_suffix"] or ""
        self._vocabulary = model["vocab"]
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._width = max(self._vocabulary.values()) + 1
        ids = self._vocabulary
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        left, right, merged = np.array(pairs, dtype=np.int64).T
        keys = left * self._width + right
        order = np.argsort(keys, kind="stable")
        self._keys, self._rank, self._merged = keys[order], order, merged
        self._kept, self._counts = kept, {"": 0}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; strings of special tokens count as one each."""
        split = [text.split(" ") for text in texts]
        known = self._counts
        new = list(set().union(*split).difference(known))
        known.update(zip(new, self._count_words(new)))
        counts = [sum(map(known.__getitem__, words)) for words in split]
        if len(known) > self._kept:
            for word in new:
                del known[word]
        return counts

    def _count_words(self, words: list[str]) -> list[int]:
        counts = np.zeros(len(words), dtype=np.int64)
        parts, owner = [], []
        for k, word in enumerate(words):
            if self._special.search(word):
                counts[k] = len(self._special.findall(word))
            for piece in self._special.split(word):
                for part in _WHITE_SPACE.split(piece):
                    if part:
                        parts.append(part)
                        owner.append(k)
        for start in range(0, len(parts), 20_000):
            some = parts[start : start + 20_000]
            tokens = self._merge(*self._pre_tokens(some))
            np.add.at(counts, np.array(owner[start : start + 20_000]), tokens)
        return counts.tolist()

    def _pre_tokens(self, parts: list[str]) -> tuple[list[str], np.ndarray, int]:
        """Pre-tokens of all parts, and the part each came from."""
        text = " ".join(parts)
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        ends = np.cumsum([len(part) + 1 for part in text.split(" ")])
        found = self._splitter.pre_tokenize_str(text)
        places = np.searchsorted(ends, [start for _, (start, _) in found], side="right")
        return [token for token, _ in found], places, len(parts)

    def _merge(self, tokens: list[str], places: np.ndarray, parts: int) -> np.ndarray:
        """Symbols left in each part after every pre-token has merged its pairs by rank."""
        ids = self._vocabulary
        symbols = np.array(
            [ids[c] for t in tokens for c in (*t[:-1], t[-1] + self._suffix)], dtype=np.int64
        )
        lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        active = np.arange(len(tokens))
        done = np.zeros(len(tokens), dtype=np.int64)
        while len(active):
            done[active] = lengths
            starts = np.cumsum(lengths) - lengths
            keys = symbols * self._width
            keys[:-1] += symbols[1:]
            keys[starts + lengths - 1] = -1  # the last symbol has no right neighbour
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            rank = np.where(self._keys[at] == keys, self._rank[at], _UNRANKED)
            lowest = np.minimum.reduceat(rank, starts)
            going = lowest < _UNRANKED
            row = np.repeat(np.arange(len(active)), lengths)
            chosen = (rank == lowest[row]) & going[row]
            # In a run such as "aaa" every second pair overlaps the one before it.
            place = np.arange(1, len(chosen) + 1)
            chosen &= (place - np.maximum.accumulate(np.where(chosen, 0, place))) % 2 == 1
            symbols[chosen] = self._merged[rank[chosen]]
            keep = going[row]
            keep[np.flatnonzero(chosen) + 1] = False
            lengths = (lengths - np.bincount(row[chosen], minlength=len(active)))[going]
            symbols, active = symbols[keep], active[going]
        return np.bincount(places, weights=done, minlength=parts).astype(np.int64)


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The worker's counter for a tokenizer file, kept from task to task."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    NULL texts count as empty: no bytes, no tokens. Repeated rows and NULL ids are kept as they
    are. Other columns are ignored.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for rows, texts in text_slices(batches):
            tokens = pa.array(counter.count(texts), pa.int64())
            size = pc.binary_length(rows["text"]).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], size, tokens, pc.greater(tokens, limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        counts, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
