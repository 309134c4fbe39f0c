"""LIBSVM text: ``<label> <index>:<value> ...`` with one-based ascending indices.

Writing formats each non-zero of a sparse vector with exactly six decimals,
rounded half away from zero, independent of locale. Reading validates every
line as a column expression, so malformed lines are quarantined with a reason
instead of failing the whole scan as Spark's ``libsvm`` source would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_NUM_FEATURES = 262144

POSITIVE_LABELS = ("1", "1.0", "+1")
NEGATIVE_LABELS = ("0", "0.0", "-1")
INDEX_PATTERN = r"^[0-9]+$"
VALUE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def six_decimals(x) -> Column:
    c = F.col(x) if isinstance(x, str) else x
    return c.cast("decimal(38,6)").cast("string")


def libsvm_line(label, indices, weights) -> Column:
    """The text line for one labelled sparse vector (zero-based indices)."""
    lab = (F.col(label) if isinstance(label, str) else label).cast("int").cast("string")
    pairs = F.zip_with(F.col(indices) if isinstance(indices, str) else indices,
                       F.col(weights) if isinstance(weights, str) else weights,
                       lambda i, w: F.concat((i + 1).cast("string"), F.lit(":"), six_decimals(w)))
    return F.array_join(F.concat(F.array(lab), pairs), " ")


def write_libsvm(df: DataFrame, path: str, label: str = "label", indices: str = "indices",
                 weights: str = "weights", mode: str = "overwrite") -> DataFrame:
    """Write LIBSVM lines as a text folder, one part per partition; returns the lines."""
    lines = df.select(libsvm_line(label, indices, weights).alias("line"))
    lines.write.mode(mode).text(path)
    return lines


def _computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once a row. Spark repeats an ordinary column's expression
    wherever a filter uses it, but moves no filter below a generator."""
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def parse_libsvm_lines(lines: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Validate (line_id, line) rows; adds status, label, indices and values."""
    trimmed = F.regexp_replace("line", r"^\s+|\s+$", "")
    df = _computed(lines, _t=trimmed)
    df = _computed(df, _f=F.split("_t", r"\s+"))
    df = _computed(df, _pairs=F.transform(F.slice("_f", 2, F.greatest(F.size("_f") - 1, F.lit(0))),
                                          lambda x: F.split(x, ":")))
    lab = F.col("_f").getItem(0)
    pair_ok = F.forall("_pairs", lambda p: (F.size(p) == 2)
                       & p.getItem(0).rlike(INDEX_PATTERN) & p.getItem(1).rlike(VALUE_PATTERN))
    idx = F.transform("_pairs", lambda p: p.getItem(0).try_cast("long"))
    df = _computed(df, _ok=pair_ok)
    df = _computed(df, _idx=F.when(F.col("_ok"), idx))
    in_range = F.forall("_idx", lambda i: F.coalesce((i >= 1) & (i <= num_features), F.lit(False)))
    n = F.size("_idx")
    ascending = (n < 2) | F.forall(
        F.zip_with(F.slice("_idx", 2, F.greatest(n - 1, F.lit(1))), F.slice("_idx", 1, F.greatest(n - 1, F.lit(1))),
                   lambda later, earlier: later > earlier),
        lambda ok: ok)
    status = (F.when((F.col("_t") == "") | F.col("_t").startswith("#"), F.lit("skipped"))
              .when(~(lab.isin(*POSITIVE_LABELS) | lab.isin(*NEGATIVE_LABELS)), F.lit("bad_label"))
              .when(~F.col("_ok"), F.lit("bad_field"))
              .when(~in_range, F.lit("index_out_of_range"))
              .when(~ascending, F.lit("indices_not_ascending"))
              .otherwise(F.lit("valid")))
    return df.select(
        "line_id", "line", status.alias("status"),
        F.when(lab.isin(*POSITIVE_LABELS), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        F.transform("_idx", lambda i: (i - 1).cast("int")).alias("indices"),
        F.transform("_pairs", lambda p: p.getItem(1).cast("double")).alias("values"),
    )


def scan_libsvm(lines: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Split LIBSVM lines into (valid rows, quarantine with line_id and reason)."""
    parsed = parse_libsvm_lines(lines, num_features)
    valid = parsed.where(F.col("status") == "valid").select("line_id", "label", "indices", "values")
    quarantine = (parsed.where(~F.col("status").isin("valid", "skipped"))
                  .select("line_id", "line", F.col("status").alias("reason")))
    return valid, quarantine


def read_libsvm_files(spark: SparkSession, path: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Clean LIBSVM files through Spark's own source; the width is always given."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
