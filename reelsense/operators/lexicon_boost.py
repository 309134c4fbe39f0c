"""Lexicon matching and boosting.

Boosting appends each strong lexicon term of a document ``repeats`` extra
times, so later term counts carry the lexicon's weight. The lexicon is a
parameter table (one row per term), broadcast after a size check; documents
are exploded to tokens and joined to it map-side, so only matched tokens are
shuffled for counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsense.operators.joins import broadcast_if_small
from reelsense.operators.tfidf import exploded_counts


def token_occurrences(docs: DataFrame, key_cols=("corpus", "path"), tokens: str = "tokens",
                      one_row: bool = False) -> DataFrame:
    """(key..., term, occurrences) for every distinct token of every document. With ``one_row``
    every document is known to stand on one row, which spares grouping the rows."""
    keys = list(key_cols)
    counts = exploded_counts(docs, keys, tokens, "occurrences")
    return counts if one_row else counts.groupBy(*keys, "term").agg(F.sum("occurrences").alias("occurrences"))


def lexicon_match(docs: DataFrame, lexicon: DataFrame, key_cols=("corpus", "path"),
                  tokens: str = "tokens") -> DataFrame:
    """Distinct tokens of each document that are lexicon terms, with occurrences,
    polarity and repeats. The join runs before the count, so unmatched tokens are
    dropped map-side."""
    keys = list(key_cols)
    lex = broadcast_if_small(lexicon.select("term", "polarity", "repeats"))
    return (docs.select(*keys, F.explode(tokens).alias("term"))
            .join(lex, "term")
            .groupBy(*keys, "term")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.first("polarity").alias("polarity"),
                 F.first("repeats").alias("repeats")))


def boosted_counts(docs: DataFrame, lexicon: DataFrame, key_cols=("corpus", "path"),
                   tokens: str = "tokens", one_row: bool = False) -> DataFrame:
    """(key..., term, count): occurrences plus the term's repeats (once per document)."""
    keys = list(key_cols)
    lex = broadcast_if_small(lexicon.select("term", "repeats"))
    occ = token_occurrences(docs, keys, tokens, one_row)
    return (occ.join(lex, "term", "left")
            .select(*keys, "term",
                    (F.col("occurrences") + F.coalesce(F.col("repeats"), F.lit(0))).cast("bigint").alias("count")))


def boost_suffix(docs: DataFrame, lexicon: DataFrame, key: str = "path", tokens: str = "tokens") -> DataFrame:
    """(key, suffix): the strong terms of each document in ascending code-point
    order, each written ``repeats`` times, space separated. Only documents with at
    least one strong term get a row; each list is bounded by the lexicon size."""
    strong = broadcast_if_small(lexicon.where(F.col("repeats") > 0).select("term", "repeats"))
    matched = (docs.select(key, F.explode(F.array_distinct(tokens)).alias("term"))
               .join(strong, "term"))
    grouped = matched.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("term", "repeats"))).alias("_tr"))
    words = F.flatten(F.transform("_tr", lambda s: F.array_repeat(s.getField("term"), s.getField("repeats"))))
    return grouped.select(key, F.array_join(words, " ").alias("suffix"))


def boost_text(docs: DataFrame, lexicon: DataFrame, key: str = "path", text: str = "body",
               tokens: str = "tokens") -> DataFrame:
    """(key, boosted): the text, then one space and the boost suffix when there is one."""
    suffix = boost_suffix(docs, lexicon, key, tokens)
    return (docs.select(key, text).join(suffix, key, "left")
            .select(key, F.when(F.col("suffix").isNull(), F.col(text))
                    .otherwise(F.concat(F.col(text), F.lit(" "), F.col("suffix"))).alias("boosted")))


def last_line(text) -> F.Column:
    """The final line of a text; one trailing break closes it, so a text ending in
    two breaks has an empty last line."""
    body = F.col(text) if isinstance(text, str) else text
    lines = F.regexp_replace(body, r"\r\n?", "\n")
    closed = F.when(lines.endswith("\n"), F.left(lines, F.length(lines) - 1)).otherwise(lines)
    return F.substring_index(closed, "\n", -1)


# Literal word splitting of the line-by-line boost: a greedy markup span ('<' to
# the last '>' of the line) or any run of non-word characters separates words;
# case is kept. The markup spans are replaced first and the rest is split on a
# character class, which is the same split without a repeated regex group
# (Java evaluates repeated groups recursively, which overflows on long runs).
GREEDY_SPAN = r"<.+>"
NON_WORD_RUN = r"\W+"


def literal_words(line) -> F.Column:
    c = F.col(line) if isinstance(line, str) else line
    pieces = F.split(F.regexp_replace(c, GREEDY_SPAN, " "), NON_WORD_RUN)
    return F.filter(F.array_distinct(pieces), lambda w: w != "")
