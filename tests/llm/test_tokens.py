"""Token counts and token alignment against plain Python over the same texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from reelsense.llm import token_alignment, token_counts
from tests.llm.rows import by_id, documents, odd_texts

SPECIAL = "<|startoftext|> the end<|endoftext|>9<s> ok </s>"
PARTS = ["a", "Σ", "ς", "the", "1", "9", " ", "  ", "\n", "\t", "́", "'", "s", "'s", "<|endoftext|>", "<s>", "É", "你", "_", "|",
         "\xa0", "\r", "\x85", "\x1c", "-", "　", "İ"]


@pytest.fixture(scope="module")
def word_tokenizer():
    return token_counts.load_tokenizer(token_counts.tokenizer_file(token_counts.TOKENIZER))


@pytest.fixture(scope="module")
def aligner():
    return token_alignment.Aligner(*map(token_counts.tokenizer_file, (token_alignment.BYTE_LEVEL, token_alignment.PIECES)))


@pytest.fixture(params=["tables", "odd"])
def case(request, spark, data_root, tmp_path):
    if request.param == "tables":
        return os.path.join(data_root, "sf0.001")
    texts = [*odd_texts(), SPECIAL, "a▁b", "x" * 200_000, "0123456789abcdef" * 20_000]
    rows = documents(spark, texts).withColumn("n_bytes", F.lit("clash")).withColumn("links", F.lit("clash"))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def texts_of(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def test_counts_equal_whole_texts(spark, case, word_tokenizer):
    texts, got = texts_of(spark, case), by_id(token_counts.document_token_counts(spark, case))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        n = len(word_tokenizer.encode(text, add_special_tokens=False).ids)
        assert tuple(got[i]) == (i, len(text.encode()), n, n > 2048)


def test_no_token_spans_a_cut(word_tokenizer, aligner, monkeypatch):
    rng, pieces = random.Random(3), token_counts.text_pieces
    for _ in range(500):
        text = "".join(rng.choices(PARTS, k=60))
        cut = list(pieces(text, token_counts.BETWEEN_WORDS, 5))
        assert "".join(cut) == text
        counts = [len(word_tokenizer.encode(t, add_special_tokens=False).ids) for t in (text, *cut)]
        assert counts[0] == sum(counts[1:])
        whole = aligner.align(text)
        monkeypatch.setattr(token_alignment, "text_pieces", lambda t, b: pieces(t, b, 5))
        parts = aligner.align(text)
        monkeypatch.undo()
        assert whole is parts is None or (whole[:3] == parts[:3] and (whole[3] == parts[3]).all())


def aligned(text, aligner, byte_level):
    """Groups of ids whose bytes end together, found by walking over both lists."""
    a, b = byte_level.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    spelt_a, spelt_b = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
    if not text or not b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
        return [], [], []
    ends_a, ends_b = list(accumulate(map(len, spelt_a))), list(accumulate(map(len, spelt_b)))
    groups = defaultdict(lambda: ([], []))
    common = sorted(set(ends_a) & set(ends_b))
    for side, ids, ends in ((0, a, ends_a), (1, b, ends_b)):
        at = 0
        for i, end in zip(ids, ends, strict=True):
            groups[common[at]][side].append(i)
            at += end == common[at]
    return a, b, [groups[end] for end in common]


def test_alignment(spark, case, aligner):
    texts = texts_of(spark, case)
    byte_level = token_counts.load_tokenizer(token_counts.tokenizer_file(token_alignment.BYTE_LEVEL))
    byte_level.encode_special_tokens = True
    found = {i: aligned(t, aligner, byte_level) for i, t in texts.items()}
    links = {i: [(a[-1], b[-1]) for a, b in groups] for i, (_, _, groups) in found.items()}
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    got = by_id(token_alignment.aligned_tokens(spark, case))
    assert got.keys() == texts.keys()
    for i, (a, b, groups) in found.items():
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert tuple(got[i]) == (
            i, len(a), len(b), len(groups), len(groups), sum(counts[p] == best[p[1]] for p in links[i]),
            sum(counts[p] for p in links[i]), hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_empty_and_repeated_rows(spark):
    files = [token_counts.tokenizer_file(f) for f in (token_counts.TOKENIZER, token_alignment.BYTE_LEVEL, token_alignment.PIECES)]
    assert token_counts.token_counts(documents(spark, []), files[0]).collect() == []
    assert token_alignment.rate_links(token_alignment.align_documents(documents(spark, []), *files[1:]), 32_000).collect() == []
    twice = documents(spark, [(1, "two words"), (1, "two words"), (None, None)])
    assert sorted(r.n_tokens for r in token_counts.token_counts(twice, files[0]).collect()) == [0, 2, 2]
    rated = token_alignment.rate_links(token_alignment.align_documents(twice, *files[1:]), 32_000).collect()
    assert sorted((r.n_links, r.n_best, r.count_sum) for r in rated) == [(0, 0, 0), (2, 2, 4), (2, 2, 4)]
