"""Small tables with odd rows: nulls, empty and long texts, ties and repeated rows."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """A documents table with ids from 0; ``texts`` may hold (doc_id, text) pairs instead."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    sources = sources or ["a"] * len(rows)
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for (i, t), s in zip(rows, sources, strict=True)], DOCS)


def odd_texts():
    long = " ".join(f"word{i % 997} other{i % 89}" for i in range(20_000))
    return [None, "", " ", "...", "one", "one", "ONE", "é à ü", "\x00\t\n", long, long, long + " end",
            "a b c d e f g h i j k l m n o p", "a b c d e f g h i j k l m n o q", None, ""]


def by_id(df):
    """Rows by doc_id, for tables without repeated ids."""
    rows = df.collect()
    out = {r.doc_id: r for r in rows}
    assert len(out) == len(rows)
    return out
