"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word select how many integers it holds and how wide they are; the other 60
bits hold them, the first in the lowest place. Integers are coded in blocks of ``BLOCK``; a word
never crosses a block, and the offset of each block's first word is kept, so blocks decode alone
or all at once. An integer of more than 60 bits is an escape: its word holds a place in the list
of escaped values instead.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
ESCAPE = 0
# Selector: integers in a word, bits of each. Selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, block_offsets, escaped)`` of an array of unsigned integers."""
    values = np.asarray(values, dtype=np.uint64)
    size = len(values)
    blocks = -(-size // BLOCK)
    if not size:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
    padded = np.zeros(blocks * BLOCK, dtype=np.uint64)
    padded[:size] = values
    # Beyond the end of a block, integers count as too wide for any word.
    width = np.full((blocks, BLOCK + COUNTS.max()), 127, dtype=np.int8)
    width[:, :BLOCK] = _bit_lengths(padded).reshape(blocks, BLOCK)
    if size % BLOCK:
        width[-1, size % BLOCK :] = 127
    selector = np.full((blocks, BLOCK), ESCAPE, dtype=np.int8)
    widest, reach = width[:, :BLOCK].copy(), 1  # of the next ``reach`` integers
    for s in range(len(COUNTS) - 1, 0, -1):
        for k in range(reach, COUNTS[s]):
            np.maximum(widest, width[:, k : k + BLOCK], out=widest)
        reach = COUNTS[s]
        fits = widest <= WIDTHS[s]
        if s < len(COUNTS) - 1 and not fits.any():
            break  # longer runs of narrower integers would hold such a run
        selector[fits] = s
    starts = np.zeros((blocks, BLOCK), dtype=bool)
    row, at = np.arange(blocks), np.zeros(blocks, dtype=np.int64)
    length = np.full(blocks, BLOCK)
    length[-1] = size - (blocks - 1) * BLOCK
    while len(row):
        starts[row, at] = True
        at = at + COUNTS[selector[row, at]]
        more = at < length[row]
        row, at = row[more], at[more]
    offsets = np.concatenate([[0], np.cumsum(starts.sum(axis=1))[:-1]])
    first = np.flatnonzero(starts)
    chosen = selector.reshape(-1)[first]
    words = np.zeros(len(first), dtype=np.uint64)
    for s in range(1, len(COUNTS)):
        mine = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s] if len(mine) else 0):
            words[mine] |= padded[first[mine] + k] << np.uint64(k * WIDTHS[s])
    words |= chosen.astype(np.uint64) << np.uint64(60)
    escapes = np.flatnonzero(chosen == ESCAPE)
    words[escapes] = np.arange(len(escapes), dtype=np.uint64)
    return words, offsets, padded[first[escapes]]


def decode(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The integers of ``words``, all selectors decoded in bulk."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    ends = np.cumsum(counts)
    out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        if s == ESCAPE:
            out[ends[mine] - 1] = escaped[words[mine].astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        first = ends[mine] - COUNTS[s]
        for k in range(COUNTS[s]):
            out[first + k] = (words[mine] >> np.uint64(k * WIDTHS[s])) & mask
    return out


def decode_block(words: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, block: int):
    """The integers of one block, without decoding those before it."""
    end = offsets[block + 1] if block + 1 < len(offsets) else len(words)
    return decode(words[offsets[block] : end], escaped)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    low = _exponents(values & np.uint64(0xFFFFFFFF))
    high = values >> np.uint64(32)
    return np.where(high > 0, _exponents(high) + 32, low) if high.any() else low


def _exponents(values: np.ndarray) -> np.ndarray:
    """Bit lengths of integers below 2**53, read from the exponents of their floating-point form."""
    return np.maximum((values.astype(np.float64).view(np.int64) >> 52) - 1022, 0)
