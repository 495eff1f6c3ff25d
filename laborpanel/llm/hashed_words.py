"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

import numpy as np

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers(base: int, size: int) -> np.ndarray:
    table = _tables[base]
    while len(table) < size:
        table = np.concatenate([table, table * np.uint64(int(table[-1]) * base & _MASK)])
    _tables[base] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_bounds(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last."""
    visible = np.zeros(len(raw) + 2, dtype=np.int8)
    visible[1:-1] = ~_BLANK[np.frombuffer(raw, dtype=np.uint8)]
    edge = np.diff(visible)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def hash_spans(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end; ``ends`` may hold several rows of ends."""
    return hash_number_spans(np.frombuffer(raw, dtype=np.uint8), starts, ends)


def hash_number_spans(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same for spans of unsigned integers."""
    sums = np.zeros(len(numbers) + 1, dtype=np.uint64)
    values = numbers.astype(np.uint64) + np.uint64(1)
    np.cumsum(values * _powers(_BASE, len(numbers)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(numbers) + 1)[starts])


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: the words of all texts in turn, and where each text's words begin.

    ``first`` has one entry more than there are texts.
    """
    raw = b"\n".join(texts)
    starts, ends = word_bounds(raw)
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hash_spans(raw, starts, ends), np.searchsorted(starts, text_starts)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, whichever text they belong to."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[length:] - sums[:count]) * _powers(_INVERSE, count))
