"""Encoding whole documents with a byte-level BPE tokenizer file.

Byte-level BPE never merges across the boundary in front of a single space that a visible
character follows, so a text is the concatenation of its space-separated segments. Most segments
repeat; each worker keeps the ids of the ones it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

# Distinct segments a worker keeps; segments beyond that are encoded again when they come back.
KEPT_SEGMENTS = 400_000
SPACE_MARK = "Ġ"  # how the vocabulary spells a leading space
# A space before another space, a line break or the end joins a longer run of white space.
_SPACE_RUN = re.compile(" (?:[\\s\u180e]|\\Z)")


class DocumentEncoder:
    """Token ids of whole texts, exactly as the tokenizer file gives them without special tokens.

    Texts with runs of white space, or with the string of a special token, are handed to the
    tokenizer whole; all others go through the segment cache.
    """

    def __init__(self, path: str, kept: int = KEPT_SEGMENTS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.end_id = max(self._tokenizer.get_added_tokens_decoder(), default=0)
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._odd = re.compile("|".join(["[\\s\u180e]", *map(re.escape, special)]))
        vocabulary = self._tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(SPACE_MARK)]] = True
        self._kept = kept
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One array of unsigned 32-bit ids per text."""
        split = [
            None if _SPACE_RUN.search(text) or self._special.search(text) else text.split(" ")
            for text in texts
        ]
        whole = [text for text, parts in zip(texts, split) if parts is None]
        heads = [parts[0] for parts in split if parts is not None]
        encoded = iter(self._encode_each(whole))
        opening = iter(self._encode_each(heads))
        known, new = self._ids, set()
        for parts in split:
            if parts is not None:
                new.update(parts[1:])
        new = list(new.difference(known))
        self._learn(new)
        out = []
        for parts in split:
            if parts is None:
                raw = next(encoded)
            else:
                raw = next(opening) + b"".join(map(known.__getitem__, parts[1:]))
            out.append(np.frombuffer(raw, dtype="<u4"))
        if len(known) > self._kept:
            for segment in new:
                del known[segment]
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each of some distinct words after a space, as unsigned 32-bit integers.

        An empty word has none. Words are split at blanks, but may hold other white space.
        """
        known = self._ids
        new = [word for word in words if word and word not in known]
        odd = [word for word in new if self._odd.search(word)]
        self._learn([word for word in new if not self._odd.search(word)] if odd else new)
        known.update(zip(odd, self._encode_each([" " + word for word in odd])))
        ids = [known[word] if word else b"" for word in words]
        if len(known) > self._kept:
            for word in new:
                del known[word]
        return ids

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _learn(self, segments: list[str], at_once: int = 2_000) -> None:
        """Encode segments joined by spaces; each id that opens with a space starts the next."""
        if not segments:
            return
        joined = [
            " " + " ".join(segments[i : i + at_once]) for i in range(0, len(segments), at_once)
        ]
        raw = b"".join(self._encode_each(joined))
        starts = np.flatnonzero(self.opens[np.frombuffer(raw, dtype="<u4")]) * 4
        ends = np.append(starts[1:], len(raw))
        self._ids.update(
            (segment, raw[a:b])
            for segment, a, b in zip(segments, starts.tolist(), ends.tolist(), strict=True)
        )


@functools.lru_cache(maxsize=2)
def document_encoder(path: str) -> DocumentEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return DocumentEncoder(path)
