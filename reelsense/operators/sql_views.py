"""Running Spark SQL over a DataFrame registered as a temporary view.

Lets a filter or report over predictions be written as SQL text; Catalyst
plans it exactly like the equivalent DataFrame calls.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def sql_over(df: DataFrame, statement: str, view: str = "predictions") -> DataFrame:
    """Run ``statement`` with ``{view}`` standing for ``df``.

    The view gets a unique name per call, so concurrent jobs in one session do
    not see each other's rows.
    """
    name = f"{view}_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(statement.format(**{view: name}))


AGREEING_SQL = "SELECT path, split, label, cluster FROM {predictions} WHERE cluster = label"
