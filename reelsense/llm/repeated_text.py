"""Removing passages that repeat across documents, found by a distributed suffix array.

A repeat is a string of WINDOW bytes that also starts in a document with a smaller
doc_id. The suffix array is built in parts that can hold equal strings:

1. Every string of WINDOW bytes has an anchor, the smallest hash among its short
   substrings. Equal strings have equal anchors, so strings whose anchor is found in one
   document only need no sorting.
2. The others are cut out with their surroundings and dealt by anchor. Each part is
   sorted by the difference-cover algorithm: sampled triples are sorted and named, names
   are sorted again where they repeat, the remaining suffixes are merged in.
3. Neighbours in suffix order with equal prefixes of WINDOW bytes are the same string;
   the smallest document of such a run keeps it, all others lose it.

Documents are dealt into fixed parts by hash. Each step works a part out anew from its
texts, so only anchors, cut-out strings and marks travel.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.suffixes import suffix_array
from reelsense.llm.tables import read
from reelsense.llm.words import BASE, mix

WINDOW = 50
ANCHOR = 16  # bytes hashed for an anchor
PART_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20  # of documents, whose anchors meet in one bucket
SORTED_BYTES = 1 << 20  # of cut-out strings in one suffix array
NO_ID = 2**63 - 1  # documents without an id come last

MESSAGE = "bucket long, part long, kind string, hashes binary, lengths binary, owners binary, bytes binary"


class Cuts(NamedTuple):
    """Runs of strings with one anchor: where they start, how many strings, which document."""

    anchor: np.ndarray
    start: np.ndarray
    count: np.ndarray
    doc: np.ndarray


class Part:
    """The documents of one part in a fixed order, as one run of bytes."""

    def __init__(self, table: pa.Table) -> None:
        rows = sorted((NO_ID if d is None else d, t, d is None)
                      for d, t in zip(table["doc_id"].to_pylist(), table["body"].to_pylist(), strict=True))
        self.ids = np.array([r[0] for r in rows], np.int64)
        self.null = [r[2] for r in rows]
        self.lengths = np.array([len(r[1]) for r in rows], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.bytes = np.frombuffer(b"".join(r[1] for r in rows), np.uint8)

    def cuts(self) -> Cuts:
        if len(self.bytes) < WINDOW:
            none = np.zeros(0, np.int64)
            return Cuts(none.astype(np.uint64), none, none, none)
        eight = _eights(self.bytes)
        low = mix(eight[:-8] * np.uint64(BASE) + eight[8:])
        span, width = WINDOW - ANCHOR + 1, 1
        while width < span:  # smallest hash of every window, by doubling
            step = min(width, span - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        inside = np.ones(len(low), bool)
        for end in self.ends[:-1]:  # strings never cross documents
            inside[max(0, end - WINDOW + 1):end] = False
        for i in np.flatnonzero(self.lengths < WINDOW):
            inside[self.ends[i] - self.lengths[i]:self.ends[i]] = False
        new = inside.copy()
        new[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
        start = np.flatnonzero(new)
        stop = np.flatnonzero(inside & np.append(~inside[1:] | new[1:], True)) + 1
        pieces = (stop - start + 63) // 64  # marks are kept in 64 bits
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, stop = np.repeat(start, pieces) + 64 * nth, np.repeat(stop, pieces)
        return Cuts(low[start], start, np.minimum(stop - start, 64), np.searchsorted(self.ends, start, side="right"))


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number."""
    out = np.empty(max(0, len(data) - 7), np.uint64)
    for s in range(min(8, len(out))):
        out[s::8] = data[s:s + 8 * len(out[s::8])].view(np.uint64)
    return out


def _bucket(anchors: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(anchors) % np.uint64(buckets)).astype(np.int64)


def _sorted_anchors(cuts: Cuts, ids: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The part's different anchors by bucket and value, whether several documents have
    them, and where each bucket begins."""
    order = np.argsort(cuts.anchor, kind="stable")
    anchor, doc = cuts.anchor[order], ids[cuts.doc[order]]
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, np.int64)
    several = np.zeros(len(first), bool)
    if len(first):
        several = np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first)
    anchor = anchor[first]
    bucket = _bucket(anchor, buckets)
    order = np.argsort(bucket, kind="stable")
    return anchor[order], several[order], np.searchsorted(bucket[order], np.arange(buckets + 1))


def _messages(rows: list[dict]) -> pa.Table:
    names = [f.split()[0] for f in MESSAGE.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), *[pa.binary()] * 4]
    return pa.table({n: pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds, strict=True)})


def _send_anchors(buckets: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        part = Part(table)
        anchors, several, at = _sorted_anchors(part.cuts(), part.ids, buckets)
        return _messages([{"bucket": b, "part": key[0].as_py(), "kind": "anchors", "hashes": anchors[s:e].tobytes(),
                           "owners": several[s:e].tobytes()}
                          for b, (s, e) in enumerate(zip(at, at[1:], strict=False)) if e > s])
    return send


def _column(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table[name].to_pylist()]


def _mark_shared(table: pa.Table) -> pa.Table:
    """For each part's anchors of this bucket, whether two documents have them."""
    anchors, several = _column(table, "hashes", np.uint64), _column(table, "owners", bool)
    _, which, times = np.unique(np.concatenate(anchors), return_inverse=True, return_counts=True)
    shared = times > 1
    shared[which[np.concatenate(several)]] = True
    marks = np.split(shared[which], np.cumsum([len(a) for a in anchors])[:-1])
    return _messages([{"bucket": b, "part": p, "kind": "shared", "owners": np.packbits(m).tobytes()} for b, p, m in
                      zip(table["bucket"].to_pylist(), table["part"].to_pylist(), marks, strict=True)])


class SharedCuts(NamedTuple):
    """Cuts with shared anchors, and the different strings among them, by bucket."""

    cuts: Cuts
    which: np.ndarray  # the number of each cut's string
    first: np.ndarray  # a cut that holds each different string, of its smallest document
    at: np.ndarray  # where each bucket's strings begin


def _different(data: np.ndarray, anchor: np.ndarray, start: np.ndarray, count: np.ndarray,
               owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each string among the different ones, which are ordered by anchor, and
    where the smallest owner of each has it. Equal strings agree in anchor, length and hash."""
    powers = np.full(len(data) + 1, BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[:-1])))
    whole = mix((sums[start + count + WINDOW - 1] - sums[start]) * powers[len(data) - start] + count.astype(np.uint64))
    order = np.lexsort((owner, whole, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order[1:]] != anchor[order[:-1]]) | (whole[order[1:]] != whole[order[:-1]])
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return which, order[new]


def _shared_cuts(part: Part, answers: pa.Table, buckets: int) -> SharedCuts:
    cuts = part.cuts()
    anchors, _, at = _sorted_anchors(cuts, part.ids, buckets)
    shared = np.zeros(len(anchors), bool)
    for b, kind, marks in zip(*(answers[c].to_pylist() for c in ("bucket", "kind", "owners")), strict=True):
        if kind == "shared":
            shared[at[b]:at[b + 1]] = np.unpackbits(np.frombuffer(marks, np.uint8), count=at[b + 1] - at[b])
    known = np.sort(anchors[shared])
    place = np.minimum(np.searchsorted(known, cuts.anchor), max(0, len(known) - 1))
    cuts = Cuts(*(c[known[place] == cuts.anchor] if len(known) else c[:0] for c in cuts))
    which, first = _different(part.bytes, cuts.anchor, cuts.start, cuts.count, cuts.doc)
    bucket = _bucket(cuts.anchor[first], buckets)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return SharedCuts(cuts, place[which], first[order], np.searchsorted(bucket[order], np.arange(buckets + 1)))


def _gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of all the strings, one after the other."""
    begin = np.cumsum(length) - length
    return data[np.arange(length.sum()) + np.repeat(start - begin, length)]


def _send_strings(buckets: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _messages([])
        part = Part(table)
        found = _shared_cuts(part, answers, buckets)
        rows = []
        for b in np.flatnonzero(np.diff(found.at)):
            cut = found.first[found.at[b]:found.at[b + 1]]
            count = found.cuts.count[cut]
            rows.append({"bucket": int(b), "part": key[0].as_py(), "kind": "strings",
                         "hashes": found.cuts.anchor[cut].tobytes(), "lengths": count.astype(np.uint8).tobytes(),
                         "owners": part.ids[found.cuts.doc[cut]].tobytes(),
                         "bytes": _gather(part.bytes, found.cuts.start[cut], count + WINDOW - 1).tobytes()})
        return _messages(rows)
    return send


def first_owners(data: np.ndarray, count: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For strings of count + WINDOW - 1 bytes each, one after the other in ``data``: the
    smallest owner of each of their windows, found among neighbours in suffix order."""
    length = count + WINDOW - 1
    begin = np.cumsum(length) - length
    window = np.full(len(data), -1)
    starts = _gather(np.arange(len(data)), begin, count)
    window[starts] = np.arange(len(starts))
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[window[order] >= 0]
    eight, same = _eights(data), np.ones(len(order) - 1, bool)
    for at in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        prefix = eight[order + at]
        same &= prefix[1:] == prefix[:-1]
    run = np.flatnonzero(np.append(True, ~same))
    owners = np.repeat(owner, count)[window[order]]
    out = np.empty(len(starts), np.int64)
    out[window[order]] = np.repeat(np.minimum.reduceat(owners, run), np.diff(np.append(run, len(order))))
    return out


def _mark_repeats(table: pa.Table) -> pa.Table:
    """For each part's strings of this bucket, a bit for each window that an earlier document has."""
    anchors = _column(table, "hashes", np.uint64)
    sizes = np.cumsum([len(a) for a in anchors])
    anchor, count = np.concatenate(anchors), np.concatenate(_column(table, "lengths", np.uint8)).astype(np.int64)
    owner, data = (np.concatenate(_column(table, n, k)) for n, k in (("owners", np.int64), ("bytes", np.uint8)))
    length = count + WINDOW - 1
    begin = np.cumsum(length) - length
    which, best = _different(data, anchor, begin, count, owner)
    marks = np.zeros(len(anchor), np.uint64)
    # a string that is alone with its anchor has no window in common with another one
    same = anchor[best[1:]] == anchor[best[:-1]]
    order = best[np.append(False, same) | np.append(same, False)]
    edges = np.flatnonzero(np.append(np.diff(anchor[order], prepend=anchor[order[:1]] + np.uint64(1)) != 0, True))
    total = np.concatenate(([0], np.cumsum(length[order])))
    at = 0
    while at < len(edges) - 1:  # strings of one anchor stay together
        end = max(at + 1, int(np.searchsorted(total[edges], total[edges[at]] + SORTED_BYTES, side="right")) - 1)
        chosen, at = order[edges[at]:edges[end]], end
        texts = _gather(data, begin[chosen], length[chosen])
        first = first_owners(texts, count[chosen], owner[chosen])
        late = (first < np.repeat(owner[chosen], count[chosen])).astype(np.uint64)
        head = np.cumsum(count[chosen]) - count[chosen]
        bit = np.arange(len(late)) - np.repeat(head, count[chosen])
        marks[chosen] = np.add.reduceat(late << bit.astype(np.uint64), head)
    # whoever is not the first to have a string loses all of it
    marks = np.where(owner > owner[best][which], ~np.uint64(0), marks[best][which])
    return _messages([{"bucket": b, "part": p, "kind": "repeats", "hashes": m.tobytes()} for b, p, m in
                      zip(table["bucket"].to_pylist(), table["part"].to_pylist(), np.split(marks, sizes[:-1]), strict=True)])


def _remove(buckets: int):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        part = Part(table)
        found = _shared_cuts(part, answers, buckets)
        marks = np.zeros(len(found.first), np.uint64)
        for b, kind, m in zip(*(answers[c].to_pylist() for c in ("bucket", "kind", "hashes")), strict=True):
            if kind == "repeats":
                marks[found.at[b]:found.at[b + 1]] = np.frombuffer(m, np.uint64)
        cuts, ids = found.cuts, part.ids
        holder = ids[cuts.doc[found.first]][found.which]  # has the string first in this part
        mark = np.where(ids[cuts.doc] > holder, ~np.uint64(0), marks[found.which])
        bit = np.arange(cuts.count.sum()) - np.repeat(np.cumsum(cuts.count) - cuts.count, cuts.count)
        late = (np.repeat(mark, cuts.count) >> bit.astype(np.uint64)) & np.uint64(1) > 0
        starts = (np.repeat(cuts.start, cuts.count) + bit)[late]
        size = len(part.bytes) + 1
        covered = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + WINDOW, minlength=size)) > 0
        out = []
        for none, i, n, end in zip(part.null, ids.tolist(), part.lengths.tolist(), part.ends.tolist(), strict=True):
            gone = covered[end - n:end]
            edge = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0]))))
            kept = part.bytes[end - n:end][~gone].tobytes()
            out.append({"doc_id": None if none else i, "n_bytes": n, "n_removed": n - len(kept),
                        "n_spans": len(edge) // 2, "kept_sha256": hashlib.sha256(kept).hexdigest(),
                        "spans": edge.tolist()})
        return pa.Table.from_pylist(out, pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
            ("kept_sha256", pa.string()), ("spans", pa.list_(pa.int64()))]))
    return remove


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with what is left of its UTF-8 bytes.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and spans (start and end of
    each removed run of bytes, in turn). Of equal doc_ids none comes before the other; a
    null doc_id comes last; a null text counts as empty.
    """
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = int(total // PART_BYTES + 1), int(total // BUCKET_BYTES + 1)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), body.alias("body"),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"))
    by_part = rows.groupBy("part")
    shared = by_part.applyInArrow(_send_anchors(buckets), MESSAGE).groupBy("bucket").applyInArrow(_mark_shared, MESSAGE)
    repeats = (by_part.cogroup(shared.groupBy("part")).applyInArrow(_send_strings(buckets), MESSAGE)
               .groupBy("bucket").applyInArrow(_mark_repeats, MESSAGE))
    return by_part.cogroup(shared.unionByName(repeats).groupBy("part")).applyInArrow(
        _remove(buckets), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<long>")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after the removal of passages that an earlier document has."""
    return without_repeats(read(spark, tables_dir, "documents"))
