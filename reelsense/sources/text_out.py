"""Plain-text outputs: the predictions file."""

from __future__ import annotations

import io
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsense.session import file_system, qualified, ship_by_value, work_location

ship_by_value()


def prediction_lines(df: DataFrame, id_col: str = "id", prediction: str = "prediction") -> DataFrame:
    """Add ``line``: the id, one space, the predicted class."""
    return df.withColumn("line", F.concat_ws(" ", F.col(id_col), F.col(prediction).cast("int").cast("string")))


def _lines_in_order(batches, folder):
    """The lines of a folder's part files, in the order of the parts."""
    import pandas as pd
    from pyarrow.fs import FileSelector

    store, base = file_system(folder)
    for _ in batches:
        parts = [f for f in store.get_file_info(FileSelector(base)) if f.base_name.startswith("part-")]
        for part in sorted(parts, key=lambda f: int(f.base_name.split("-")[1])):
            with io.TextIOWrapper(store.open_input_file(part.path), "utf-8", newline="\n") as lines:
                while some := list(islice(lines, 50_000)):
                    yield pd.DataFrame({"line": [line.removesuffix("\n") for line in some]})


def write_prediction_file(df: DataFrame, path: str, overwrite: bool = False,
                          id_col: str = "id", tie: str = "path") -> None:
    """Write the lines sorted by id (as text), then ``tie``, as one text file.

    Tasks sort and write ranges of ids in parallel; then one task only appends these
    ranges in order. Existing output is kept unless ``overwrite`` is asked.
    """
    spark = df.sparkSession
    ranges = work_location(spark, "sorted_lines")
    df.orderBy(id_col, tie).select("line").write.text(ranges)
    source = qualified(spark, ranges)
    joined = spark.range(0, 1, 1, 1).mapInPandas(lambda batches: _lines_in_order(batches, source), "line string")
    joined.write.mode("overwrite" if overwrite else "errorifexists").text(path)
