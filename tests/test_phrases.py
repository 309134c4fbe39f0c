"""Multiword lexicon terms in running text against a plain search from left to right."""

import os
from collections import Counter

from reelsense.operators.phrases import lexicon_phrases, phrase_matches
from reelsense.plans.corpus import documents, lexicon


def search(tokens, phrases):
    """How often each phrase is taken: the longest one at the first free token."""
    taken, at, longest = Counter(), 0, max(map(len, phrases), default=0)
    while at < len(tokens):
        n = next((n for n in range(longest, 1, -1) if tuple(tokens[at:at + n]) in phrases and at + n <= len(tokens)), 0)
        if n:
            taken[" ".join(tokens[at:at + n])] += 1
        at += n or 1
    return taken


def matched(docs, lex):
    rows = phrase_matches(docs, lexicon_phrases(lex)).collect()
    out = {(r.path, r.phrase): (r.occurrences, r.polarity) for r in rows}
    assert len(out) == len(rows)
    return out


def test_overlaps_and_odd_terms(spark):
    lex = spark.createDataFrame([("the_good", 0.5), ("of_the_good", 0.7), ("_the__good_", 0.9), ("good", 1.0), ("good_the", 0.1),
                                 ("café_au_lait", 0.2), ("a b_c", 0.3), ("__", 0.4), ("a_a", -0.5), ("good_the_bad_end", 0.6)],
                                "term string, polarity double")
    texts = {"1": "of the good the good", "2": "good the good the bad end", "3": "a a a a a", "4": "", "5": "the",
             "6": "a b c", "7": "the good the bad end"}
    docs = spark.createDataFrame([("labelled", p, t.split()) for p, t in texts.items()], "corpus string, path string, tokens array<string>")
    assert matched(docs, lex) == {
        ("1", "of the good"): (1, 0.7), ("1", "the good"): (1, 0.9), ("2", "good the"): (1, 0.1), ("2", "good the bad end"): (1, 0.6),
        ("3", "a a"): (2, -0.5), ("7", "the good"): (1, 0.9)}
    assert matched(docs, lex.where("term = 'good'")) == {}


def test_reviews_equal_a_plain_search(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        docs = documents(spark, tables).select("corpus", "path", "tokens").cache()
        # frequent words make enough phrases to overlap
        words = ["the", "of", "and", "a", "film", "was", "it", "is", "in", "to"]
        terms = lexicon(spark, tables).select("term", "polarity").unionByName(spark.createDataFrame(
            [("_".join(p), len(p) / 10) for a in words for b in words for p in ((a, b), (a, b, "the"), (b, a, b, a))],
            "term string, polarity double"))
        phrases = {}
        for r in terms.collect():
            key = tuple(w for w in r.term.split("_") if w)
            if len(key) > 1:
                phrases[key] = max(r.polarity, phrases.get(key, -9))
        want = {(r.path, p): (n, phrases[tuple(p.split())]) for r in docs.collect() for p, n in search(r.tokens, phrases).items()}
        assert want and matched(docs, terms) == want
