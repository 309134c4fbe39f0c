"""Word pairs that stand together more often than chance, by the log-likelihood ratio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsense.session import materialize


def log_likelihood_ratio(together, first, second, total) -> Column:
    """2 * sum of k * ln(k / e) over the table "first or not" by "second or not".

    All four cells differ from their expected count by the same amount, which keeps the
    logarithms exact where a huge cell is close to what is expected.
    """
    k, r, c, n = (x.cast("double") for x in (together, first, second, total))
    gap = (k * n - r * c) / n
    cells = [(k, r * c / n, gap), (r - k, r * (n - c) / n, -gap), (c - k, (n - r) * c / n, -gap),
             (n - r - c + k, (n - r) * (n - c) / n, gap)]
    parts = [F.when(count > 0, count * F.log1p(diff / expected)).otherwise(0.0) for count, expected, diff in cells]
    return 2 * (parts[0] + parts[1] + parts[2] + parts[3])


def collocations(docs: DataFrame, terms: str = "terms") -> DataFrame:
    """(first, second, occurrences, expected, llr, together) for every pair of consecutive terms.

    No pair is cut. Pairs and the totals of either side are stored before they are joined,
    so that adaptive execution can split the pairs of a very common word.
    """
    n = F.size(terms)
    pairs = F.zip_with(F.slice(terms, 1, F.greatest(n - 1, F.lit(0))), F.slice(terms, 2, F.greatest(n - 1, F.lit(0))),
                       lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    counts = materialize(docs.select(F.inline(pairs)).groupBy("first", "second")
                         .agg(F.count(F.lit(1)).alias("occurrences")))
    firsts = materialize(counts.groupBy("first").agg(F.sum("occurrences").alias("_r")))
    seconds = materialize(counts.groupBy("second").agg(F.sum("occurrences").alias("_c")))
    total = F.lit(firsts.agg(F.coalesce(F.sum("_r"), F.lit(0))).first()[0])
    expected = F.col("_r").cast("double") * F.col("_c") / total
    return (counts.join(firsts, "first").join(seconds, "second")
            .select("first", "second", "occurrences", expected.alias("expected"),
                    log_likelihood_ratio(F.col("occurrences"), F.col("_r"), F.col("_c"), total).alias("llr"),
                    # whole numbers, so that a pair exactly as frequent as expected is not together
                    (F.col("occurrences").cast("decimal(19,0)") * total.cast("decimal(19,0)")
                     > F.col("_r").cast("decimal(19,0)") * F.col("_c").cast("decimal(19,0)")).alias("together")))
