"""Aligning the tokens of two tokenizers over the same bytes.

Where a token of one and a token of the other end at the same byte, both token lists are
cut; the pieces between two cuts say the same in both vocabularies. The two tokens that
end at a cut are linked. How often the whole collection links two ids tells which id of
one vocabulary stands for which id of the other.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.tables import read, stored
from reelsense.llm.token_counts import text_pieces, tokenizer_file
from reelsense.llm.words import slices

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"

# How the byte-level tokenizer splits a text before it merges bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No token of either vocabulary reaches over a single space between two words.
BEFORE_SPACE = re.compile(r"(?<=\S)(?= \S)")
LINKS_AT_ONCE = 1 << 18

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<long>")


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters are themselves, the other bytes follow in order from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Encodes a text with both tokenizers and groups their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        definition, alphabet = json.loads(byte_level), byte_level_alphabet()
        self.bytes_a = [b""] * (1 + max(definition["model"]["vocab"].values()))
        for token, i in definition["model"]["vocab"].items():
            self.bytes_a[i] = bytes(alphabet[c] for c in token)
        # ids number the merges in order; special tokens take no part, so their strings are ordinary text
        special = {t["id"] for t in definition["added_tokens"]}
        self.a = Encoding("byte level", pat_str=BYTE_LEVEL_WORDS, special_tokens={},
                          mergeable_ranks={t: i for i, t in enumerate(self.bytes_a) if i not in special})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]

        self.length_a, self.length_b = list(map(len, self.bytes_a)), list(map(len, self.bytes_b))
        # every id in writing, followed by what comes after it: inside or at the end of a group
        self.written = [f"{i}{mark}" for names, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))
                        for mark in marks for i in range(len(names))]

    def _write(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The groups that end at the positions ``last_a`` and ``last_b`` of both id lists."""
        line, size_a, size_b = np.empty(len(a) + len(b), np.int64), len(self.bytes_a), len(self.bytes_b)
        end_a, end_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        end_a[last_a] = end_b[last_b] = True
        # a token stands behind all tokens of earlier groups; the first list's part comes first
        line[np.arange(len(a)) + np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))] = a + size_a * end_a
        line[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = b + 2 * size_a + size_b * end_b
        return "".join(map(self.written.__getitem__, line.tolist()))

    def align(self, text: str) -> tuple[int, int, str, np.ndarray] | None:
        """Number of tokens of both kinds, digest of the groups, and the linked pairs as
        a * (size of the second vocabulary) + b; None where the tokens do not spell the text."""
        n_a = n_b = 0
        digest, links, waiting = hashlib.sha256(), [], ""
        for piece in text_pieces(" " + text, BEFORE_SPACE):
            a = self.a.encode_ordinary(piece)
            b = self.b.encode(piece[1:], num_threads=1)  # adds the space again
            spelt = piece.encode()
            if not b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == spelt:
                return None
            at_a = dict(zip(accumulate(map(self.length_a.__getitem__, a)), range(len(a)), strict=True))
            at_b = dict(zip(accumulate(map(self.length_b.__getitem__, b)), range(len(b)), strict=True))
            common = sorted(at_a.keys() & at_b.keys())
            last_a, last_b = (np.array(list(map(at.__getitem__, common))) for at in (at_a, at_b))
            ids_a, ids_b = np.array(a), np.array(b)
            digest.update(waiting.encode())
            waiting = self._write(ids_a, ids_b, last_a, last_b)
            links.append(ids_a[last_a] * len(self.bytes_b) + ids_b[last_b])
            n_a, n_b = n_a + len(a), n_b + len(b)
        digest.update(waiting[:-1].encode())  # nothing follows the last group
        return n_a, n_b, digest.hexdigest(), np.sort(np.concatenate(links))


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _encoder(files) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, none = _aligner(*files.value), (0, 0, "", np.zeros(0, np.int64))
        for b in slices(batches, "text"):
            rows = [t and aligner.align(t) or none for t in b["text"].to_pylist()]
            n_a, n_b, digests, links = zip(*rows, strict=True)
            n = pa.array(map(len, links), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), n, n,
                 pa.array(digests, pa.string()), _lists(links)],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])
    return encode


def align_documents(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups_sha256 and links of every row of ``docs``.

    Groups are written ``a1,a2|b1;a3|b2`` before hashing. Every group ends in one link: the
    last token on either side, stored as one number, in ascending order with repeats. Null
    and empty texts, and texts that either tokenizer changes, have no tokens and an empty
    groups_sha256. Repeated rows count each; other columns are ignored.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_encoder(files), ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """pair and n: how many links of all documents join the two ids.

    Of two linked tokens one ends in the other, so there are at most as many pairs as
    both vocabularies have token endings, however large the collection is.
    """
    return aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about LINKS_AT_ONCE links."""
    for b in batches:
        part = np.cumsum(b["n_links"].to_numpy()) // LINKS_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), b.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield b.slice(start, end - start)


def _rater(counted, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = counted.value
        best = np.zeros(width, np.int64)
        np.maximum.at(best, pairs % width, n)
        is_best = n == best[pairs % width]
        for b in _small(batches):
            links = b["links"]
            at = np.searchsorted(pairs, links.flatten().to_numpy(zero_copy_only=False))
            edges = np.concatenate(([0], np.cumsum(b["n_links"].to_numpy())))
            sums = [np.diff(np.concatenate(([0], np.cumsum(v[at])))[edges]) for v in (is_best, n)]
            yield pa.RecordBatch.from_arrays([*(b[c] for c in b.schema.names if c != "links"), *map(pa.array, sums)],
                                             names=[c for c in b.schema.names if c != "links"] + ["n_best", "count_sum"])
    return rate


def rate_links(aligned: DataFrame, width: int) -> DataFrame:
    """Adds n_best, the links whose pair is the most frequent one of its second id (ties
    included), and count_sum, the frequencies of all links added up.

    ``aligned`` comes from align_documents, ``width`` is the size of the second vocabulary.
    """
    counts = link_counts(aligned).orderBy("pair").toPandas()  # bounded by the vocabularies
    counted = aligned.sparkSession.sparkContext.broadcast((counts.pair.to_numpy(np.int64), counts.n.to_numpy(np.int64)))
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links"]
    return aligned.mapInArrow(_rater(counted, width), ", ".join([*kept, "n_best long", "count_sum long"]))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with the groups and links of its tokens under two public tokenizers."""
    files = [tokenizer_file(name, tokenizer_dir) for name in (BYTE_LEVEL, PIECES)]
    # texts are encoded once; both steps after that read the stored links
    aligned = stored(align_documents(read(spark, tables_dir, "documents"), *files), "aligned")
    return rate_links(aligned, len(_aligner(*files).bytes_b)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
