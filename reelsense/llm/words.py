"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

A word is a run of ASCII letters and digits or of non-ASCII characters; A to Z
count as lower case. All functions take UTF-8 bytes and work on whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII bytes that are no letter or digit become spaces, A-Z become a-z.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256))
SPACE = 32
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 2 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text, so that arrays per word stay small."""
    for b in batches:
        size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(b[column]), 0), np.int64)) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), b.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield b.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes the words of byte strings; keeps its table of powers between calls."""

    def __init__(self) -> None:
        self._grow(2 * PIECE)

    def _grow(self, size: int) -> None:
        self.powers = np.full(size + 1, BASE, np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)

    def _piece(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the words of one piece that begins and ends between words."""
        if len(data) >= len(self.powers):
            self._grow(2 * len(data))
        edge = np.flatnonzero(np.diff(np.concatenate(([0], (data != SPACE).view(np.int8), [0]))))
        starts, ends = edge[::2], edge[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        # shifting by the highest power makes the hash independent of the position
        return starts, mix((sums[ends] - sums[starts]) * self.powers[len(self.powers) - 1 - starts])

    def words(self, texts: list[bytes], table: bytes = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and each text's first word (one more entry than texts)."""
        joined = b" ".join(t.translate(table) for t in texts)
        data = np.frombuffer(joined, np.uint8)
        starts, hashes, at = [], [], 0
        while at < len(joined):
            end = joined.find(b" ", at + PIECE)
            end = len(joined) if end < 0 else end
            s, h = self._piece(data[at:end])
            starts.append(s + at)
            hashes.append(h)
            at = end
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        if not starts:
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingles(words: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words within each text, and each text's first shingle.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate(([0], np.cumsum(n)))
    owner = np.repeat(np.arange(len(n)), n)
    at = np.arange(begins[-1]) - begins[owner] + first[owner]
    out = np.zeros(len(at), np.uint64)
    last = first[owner + 1]
    for k in range(size):
        here = at + k < last
        word = words[np.minimum(at + k, len(words) - 1)] if len(words) else out
        out = np.where(here, mix(out * np.uint64(31) + word), out)
    return out, begins
