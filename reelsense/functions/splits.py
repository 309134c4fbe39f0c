"""Reproducible hold-out buckets.

A row's split depends only on its key: the first 8 hex digits of
md5('<seed>:<key>') read as an unsigned number, modulo 100. Unlike
``randomSplit`` it does not change with partitioning or with other rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 123321
DEFAULT_TRAIN_PERCENT = 90


def split_bucket(key, seed: int = DEFAULT_SEED) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_label(bucket, train_percent: int = DEFAULT_TRAIN_PERCENT) -> Column:
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.when(b < train_percent, F.lit("train")).otherwise(F.lit("test"))
