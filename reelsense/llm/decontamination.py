"""Finding benchmark questions and answers inside documents with an Aho-Corasick automaton.

Items and documents are reduced to lower-case words. Every window of ten consecutive
item words counts as a passage. Any such window holds a whole one of the item's
consecutive five-word pieces, so the automaton holds only these pieces and grows in
proportion to the benchmark. A document is scanned once for all pieces; the windows
around each hit are then looked up, and hits are mapped back to character positions of
the original text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.tables import read, stored
from reelsense.llm.words import WORD_BYTES

WINDOW = 10
# Bytes of benchmark text in one automaton. It takes about 50 times as much memory.
MAX_AUTOMATON_TEXT = 8 << 20

SCANNED = "doc_id long, body binary, n_words long, hit_words array<long>, items array<string>"


def normalised(text: bytes) -> list[bytes]:
    """The lower-case words of a text: ASCII letters and digits, and all non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def _pattern(words: list[bytes]) -> str:
    # latin-1 keeps one character per byte; the outer spaces forbid matches inside words
    return b"".join((b" ", b" ".join(words), b" ")).decode("latin-1")


def _digest(words: list[bytes]) -> bytes:
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


@dataclass
class Passages:
    """The windows of some benchmark items, ready for scanning.

    ``pieces`` finds where a window may lie: each pattern carries its number of words and
    the lengths of the windows around it. ``digests`` (sorted) and ``owners`` hold one
    entry for each window, with the item's place in ``names``.
    """

    pieces: ahocorasick.Automaton
    digests: np.ndarray
    owners: np.ndarray
    names: list[str]


def passages(items: list[tuple[str, bytes]], window: int = WINDOW) -> Passages:
    """All windows of the items; an item with fewer words, but not none, is one window."""
    piece = (window + 1) // 2
    patterns: dict[str, tuple[int, ...]] = {}
    digests, owners = [], []
    for place, (_, text) in enumerate(items):
        words = normalised(text)
        if not words:
            continue
        size, step = (window, piece) if len(words) >= window else (len(words), len(words))
        for i in range(0, len(words) - step + 1, step):
            key = _pattern(words[i:i + step])
            known = patterns.get(key, (step,))
            patterns[key] = known if size in known[1:] else (*known, size)
        for i in range(len(words) - size + 1):
            digests.append(_digest(words[i:i + size]))
            owners.append(place)
    found = ahocorasick.Automaton()
    for key, value in patterns.items():
        found.add_word(key, value)
    if patterns:
        found.make_automaton()
    every = np.array(digests, "S16")
    order = np.argsort(every, kind="stable")
    return Passages(found, every[order], np.array(owners, np.int32)[order], [name for name, _ in items])


def scan_text(text: bytes, found: Passages) -> tuple[int, set[int], set[str]]:
    """Number of words, the positions of the words hit, and the items whose windows occur."""
    words = normalised(text)
    hits, items = set(), set()
    line = _pattern(words)
    ends = list(found.pieces.iter(line)) if words and len(found.pieces) else []
    if ends:
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        places = set()
        for last, (_, (n, *sizes)) in zip(np.searchsorted(spaces, [e for e, _ in ends]).tolist(), ends, strict=True):
            for size in sizes:
                places.update((i, size) for i in range(max(0, last - size), min(last - n, len(words) - size) + 1))
        windows = sorted(places)
        digests = np.array([_digest(words[i:i + size]) for i, size in windows], "S16")
        low, high = (np.searchsorted(found.digests, digests, side) for side in ("left", "right"))
        for k in np.flatnonzero(high > low).tolist():
            hits.update(range(windows[k][0], sum(windows[k])))
        for start, end in set(zip(low.tolist(), high.tolist(), strict=True)):
            items.update(found.names[k] for k in found.owners[start:end])
    return len(words), hits, items


def _scanner(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, hits, items = [], [], []
            for text, old, names in zip(b["body"], b["hit_words"].to_pylist(), b["items"].to_pylist(),
                                        strict=True):
                words, hit, item = scan_text(text.as_py(), shared.value)
                n.append(words)
                hits.append(sorted(hit.union(old)))
                items.append(sorted(item.union(names)))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["body"], pa.array(n, pa.int64()), pa.array(hits, pa.list_(pa.int64())),
                 pa.array(items, pa.list_(pa.string()))], names=b.schema.names)
    return scan


def scan_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` (a long, returned as doc_id), body (the text's bytes), n_words, hit_words (positions of words
    inside occurring windows) and items (their item_ids, sorted as strings).

    A null text has no words; repeated rows each get a result. The benchmark is broadcast
    as one automaton while its text stays under MAX_AUTOMATON_TEXT; a larger one is dealt
    into several, and the documents are scanned once for each. An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // MAX_AUTOMATON_TEXT + 1
    found = docs.select(F.col(key).cast("long").alias("doc_id"), body.alias("body"),
                        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("hit_words"),
                        F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        chosen = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = [(r.item, bytes(r.body)) for r in
                 chosen.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                               body.alias("body")).collect()]
        found = found.mapInArrow(_scanner(spark.sparkContext.broadcast(passages(items))), SCANNED)
        if parts > 1:
            found = stored(found, "scanned")
    return found


def original_spans(text: str, hit_words: list[int]) -> list[tuple[int, int]]:
    """Character positions (end exclusive) in ``text`` of the runs of words hit."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.frombuffer(text.encode().translate(WORD_BYTES), np.uint8) != 32
    edge = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))  # code points before each byte
    spans: list[tuple[int, int]] = []
    for i, w in enumerate(hit_words):
        start, end = int(chars[edge[2 * w]]), int(chars[edge[2 * w + 1]])
        if i and hit_words[i - 1] == w - 1:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        hits, items = b["hit_words"].to_pylist(), b["items"].to_pylist()
        spans = [[{"start": s, "end": e} for s, e in original_spans(t.as_py().decode(), h)] if h else []
                 for t, h in zip(b["body"], hits, strict=True)]
        digest = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]
        yield pa.RecordBatch.from_arrays(
            [b["doc_id"], b["n_words"], pa.array(map(len, hits), pa.int64()),
             pa.array(map(len, items), pa.int64()), pa.array(digest, pa.string()),
             pa.array([bool(h) for h in hits], pa.bool_()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"])


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words that repeat a benchmark item.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined items),
    contaminated, and spans: the passages' character positions in the original text.
    """
    scanned = scan_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return scanned.mapInArrow(_summaries, "doc_id long, n_words long, n_hit long, n_items long, "
                              "items_sha256 string, contaminated boolean, spans array<struct<start:long,end:long>>")
