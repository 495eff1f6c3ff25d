"""Signature trees: finding similar sets by bitmaps and sizes of whole groups of sets.

Sets are sorted by size. A node covers a run of them and holds the OR of their bitmaps, their size
range and the most elements that any of them lost to shared bits. Two nodes can be skipped when
even the largest possible overlap of two members is too small, or when all their members are
linked already: only a spanning set of links is wanted, never all pairs of a group of copies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LEAF = 32


def bitmap(elements: np.ndarray, bits: int) -> np.ndarray:
    """The elements' bits, packed into 64-bit words."""
    flags = np.zeros(bits, dtype=bool)
    flags[(elements % np.uint64(bits)).astype(np.int64)] = True
    return np.packbits(flags).view(np.uint64)


def similar(overlap, one, other, percent: int):
    """Whether the overlap of two sets is at least ``percent`` per cent of their union."""
    return 100 * overlap >= percent * (one + other - overlap)


class SignatureTree:
    """Links between sets whose Jaccard similarity is at least ``percent`` per cent.

    ``overlap(i, j)`` counts the elements that two sets share; without it, sets are linked when
    their bitmaps don't rule it out, which loses no true link.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        bitmaps: np.ndarray,
        percent: int,
        overlap: Callable[[int, int], int] | None = None,
    ):
        self.order = np.argsort(sizes, kind="stable")
        self.sizes, self.bitmaps = sizes[self.order], bitmaps[self.order]
        self.lost = self.sizes - np.bitwise_count(self.bitmaps).sum(axis=1, dtype=np.int64)
        self.percent, self.overlap = percent, overlap
        self.group = np.arange(len(sizes))
        self.links: list[tuple[int, int]] = []

    def spanning_links(self) -> list[tuple[int, int]]:
        """Links that connect exactly the sets which chains of similar sets connect."""
        if len(self.sizes) > 1:
            root = self._node(0, len(self.sizes))
            pending = [(root, root)]
            while pending:
                a, b = pending.pop()
                if self._ruled_out(a, b):
                    continue
                if a["parts"] is None and b["parts"] is None:
                    self._compare(a, b)
                elif a is b:
                    low, high = a["parts"]
                    pending += [(low, high), (high, high), (low, low)]
                elif b["parts"] is None or (a["parts"] and a["end"] - a["start"] >= b["end"] - b["start"]):
                    pending += [(part, b) for part in a["parts"]]
                else:
                    pending += [(a, part) for part in b["parts"]]
        return [(int(self.order[i]), int(self.order[j])) for i, j in self.links]

    def _node(self, start: int, end: int) -> dict:
        parts = None
        if end - start > LEAF:
            middle = (start + end) // 2
            parts = self._node(start, middle), self._node(middle, end)
            union = parts[0]["union"] | parts[1]["union"]
        else:
            union = np.bitwise_or.reduce(self.bitmaps[start:end])
        return {
            "start": start, "end": end, "parts": parts, "union": union,
            "lost": int(self.lost[start:end].max()),
            "least": int(self.sizes[start]), "most": int(self.sizes[end - 1]),
        }

    def _ruled_out(self, a: dict, b: dict) -> bool:
        shared = int(np.bitwise_count(a["union"] & b["union"]).sum()) + min(a["lost"], b["lost"])
        most = min(shared, a["most"], b["most"])
        if not similar(most, a["least"], b["least"], self.percent):
            return True
        if 100 * a["most"] < self.percent * b["least"] or 100 * b["most"] < self.percent * a["least"]:
            return True
        one, other = self.group[a["start"] : a["end"]], self.group[b["start"] : b["end"]]
        return bool((one == one[0]).all() and (other == one[0]).all())

    def _compare(self, a: dict, b: dict) -> None:
        rows, columns = slice(a["start"], a["end"]), slice(b["start"], b["end"])
        shared = np.bitwise_count(self.bitmaps[rows, None] & self.bitmaps[None, columns])
        most = shared.sum(axis=2, dtype=np.int64)
        most += np.minimum(self.lost[rows, None], self.lost[None, columns])
        one, other = self.sizes[rows, None], self.sizes[None, columns]
        maybe = similar(np.minimum(most, np.minimum(one, other)), one, other, self.percent)
        maybe &= self.group[rows, None] != self.group[None, columns]
        for i, j in zip(*(x.tolist() for x in np.nonzero(maybe))):
            i, j = i + a["start"], j + b["start"]
            if self.group[i] == self.group[j]:
                continue
            if self.overlap is not None:
                found = self.overlap(int(self.order[i]), int(self.order[j]))
                if not similar(found, int(self.sizes[i]), int(self.sizes[j]), self.percent):
                    continue
            self.links.append((i, j))
            self.group[self.group == self.group[j]] = self.group[i]
