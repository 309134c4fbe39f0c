"""The stages one after the other."""

import os

import corpus_pipeline
from reelsense.llm.tables import stored
from tests.llm.rows import documents, odd_texts


def test_stages_keep_the_columns_and_shrink_the_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables), "stage")
        seen[name] = docs.count()
        assert docs.columns == columns + ["shard"] * (name == "sharding")
    counts = list(seen.values())
    assert 1000 > counts[0] > counts[1] > counts[2] > 700 and counts[3] == counts[4]


def test_odd_rows_pass_every_stage(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = documents(spark, odd_texts() + [(3, "..."), (3, "...")])
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).collect()
        stage(spark, docs.limit(0), tables).collect()


def test_repeated_rows_leave_one(spark):
    docs = documents(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "x")])
    left = corpus_pipeline.distinct_documents(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_short_benchmark_items_drop_only_documents_made_of_them(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "Yes"), (2, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["yes it was a good film", "Yes!", f"so {item} and much more was said after that and so on " * 2, None, ""]
    left = corpus_pipeline.uncontaminated_documents(spark, documents(spark, list(enumerate(texts))), str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [0, 3, 4]
