"""JSON-lines reviews: writing ingested corpora and reading delivered exports.

Delivered exports are validated line by line inside the JVM: each line is
parsed into a VARIANT, whose value types can be inspected, so a label written
as the string "1" is told apart from the number 1 without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABELLED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("stars", T.StringType()),
    T.StructField("label", T.LongType()),
    T.StructField("review", T.StringType()),
])

UNLABELLED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("review", T.StringType()),
])

NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line, non-ASCII text written as is (UTF-8)."""
    df.write.mode(mode).option("encoding", "UTF-8").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema: no inference pass over the data."""
    return spark.read.schema(schema).json(path)


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Validate raw export lines (line_id, line).

    Adds ``status`` ('valid', 'blank' or an invalid reason) and the decoded
    fields id, stars, label, review. A line is valid when it is one JSON object
    with string id and review and, if present, a numeric label of 0 or 1.
    """
    cleaned = F.regexp_replace(F.regexp_replace("line", "^﻿", ""), r"^\s+|\s+$", "")
    # the parser ignores what follows a value; only a single value also parses inside both brackets
    v = F.expr("""CASE WHEN try_parse_json(concat('[', _clean, ']')) IS NOT NULL
                      AND try_parse_json(concat('{"v":', _clean, '}')) IS NOT NULL
                  THEN try_parse_json(_clean) END""")
    df = lines.withColumn("_clean", cleaned).withColumn("_v", v)
    kind = F.expr("schema_of_variant(_v)")
    id_kind = F.expr("schema_of_variant(variant_get(_v, '$.id'))")
    review_kind = F.expr("schema_of_variant(variant_get(_v, '$.review'))")
    label_kind = F.expr("schema_of_variant(variant_get(_v, '$.label'))")
    stars_kind = F.expr("schema_of_variant(variant_get(_v, '$.stars'))")
    label_num = F.expr("try_variant_get(_v, '$.label', 'double')")
    label_present = label_kind.isNotNull()
    status = (F.when(F.col("_clean") == "", F.lit("blank"))
              .when(F.col("_v").isNull(), F.lit("unparsable"))
              .when(~kind.startswith("OBJECT"), F.lit("not_an_object"))
              .when(F.coalesce(id_kind, F.lit("")) != "STRING", F.lit("bad_id"))
              .when(F.coalesce(review_kind, F.lit("")) != "STRING", F.lit("bad_review"))
              .when(label_present & ~(label_kind.rlike(NUMERIC_VARIANT) & label_num.isin(0.0, 1.0)),
                    F.lit("bad_label"))
              .otherwise(F.lit("valid")))
    stars = (F.when(stars_kind == "STRING", F.expr("variant_get(_v, '$.stars', 'string')"))
             .when(stars_kind == "BIGINT", F.expr("variant_get(_v, '$.stars', 'bigint')").cast("string"))
             .when(stars_kind.isNotNull() & (stars_kind != "VOID"), F.expr("to_json(variant_get(_v, '$.stars'))")))
    return df.select(
        "line_id", "line", status.alias("status"),
        F.expr("try_variant_get(_v, '$.id', 'string')").alias("id"),
        stars.alias("stars"),
        F.when(label_present, label_num.cast("bigint")).alias("label"),
        F.expr("try_variant_get(_v, '$.review', 'string')").alias("review"),
    )


def scan_review_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (valid records, quarantine of invalid lines)."""
    parsed = parse_review_lines(lines)
    valid = (parsed.where(F.col("status") == "valid")
             .select("line_id", "id", "stars", "label", "review"))
    quarantine = (parsed.where(~F.col("status").isin("valid", "blank"))
                  .select("line_id", "line", F.col("status").alias("reason")))
    return valid, quarantine
