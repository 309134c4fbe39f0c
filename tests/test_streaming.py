"""The streaming ingest resolves versions like the batch corpus, whatever the arrival order."""

import datetime as dt
import os
import tempfile

from reelsense.sources import review_files as rf
from reelsense.streaming import review_stream as rs
from reelsense.streaming import term_stream


def test_stream_ingest_matches_batch_and_survives_restart(spark):
    t = dt.datetime(2026, 3, 1)
    d = dt.timedelta(hours=1)
    rows = [
        (1, "train/pos/1_9.txt", "first", 5, t, t, 1),
        (2, "train/neg/1_2.txt", "bad <b>film</b>", 15, t, t + d, 1),
        (3, "test/00042.txt", "unlabelled", 10, t, t + 2 * d, None),
        # A newer version of the first file, then an older one arriving late.
        (4, "train/pos/1_9.txt", "second", 6, t + 5 * d, t + 6 * d, 1),
        (5, "train/pos/1_9.txt", "stale", 5, t + 2 * d, t + 7 * d, 1),
        (6, "train/pos/noname.txt", "no separator", 12, t, t + 7 * d, 2),
    ]
    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    schema = rs.REVIEW_FILES_SCHEMA
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).write.parquet(os.path.join(landing, f"f{i}"))
        if i == 2:
            # First run drains the first three files, then stops; the second run resumes.
            rs.run_stream_ingest(spark, os.path.join(landing, "*"), os.path.join(base, "sink"),
                                 os.path.join(base, "ckpt")).awaitTermination()
    rs.run_stream_ingest(spark, os.path.join(landing, "*"), os.path.join(base, "sink"),
                         os.path.join(base, "ckpt")).awaitTermination()
    got = sorted(tuple(r) for r in rs.ingest_sink(spark, os.path.join(base, "sink")).collect())
    batch = rf.documents(rf.current_versions(spark.createDataFrame(rows, schema)))
    want = sorted(tuple(r) for r in batch.select("corpus", "path", "id", "stars", "label", "text").collect())
    assert got == want
    assert ("labelled", "train/pos/1_9.txt", "1", "9", 1, "second") in got
    quarantined = [r["path"] for r in rs.ingest_quarantine(spark, os.path.join(base, "sink")).collect()]
    assert sorted(quarantined) == ["train/pos/1_9.txt", "train/pos/1_9.txt", "train/pos/noname.txt"]
    written = spark.read.parquet(os.path.join(base, "sink", "quarantine")).select("path", "reason").collect()
    assert [tuple(r) for r in written] == [("train/pos/noname.txt", "bad_name")]


def test_document_frequencies_follow_replaced_versions(spark):
    t, d = dt.datetime(2026, 3, 1), dt.timedelta(hours=1)
    rows = [
        (1, "train/pos/1_9.txt", "great film great cast", 5, t, t, 1),
        (2, "train/neg/1_2.txt", "dull film", 5, t, t + d, 1),
        (3, "train/neg/2_2.txt", "dull plot", 5, t, t + d, 1),
        (4, "train/pos/1_9.txt", "great plot", 5, t + 5 * d, t + 6 * d, 1),
        (5, "train/pos/1_9.txt", "stale cast", 5, t + 2 * d, t + 7 * d, 1),
        (4, "train/pos/1_9.txt", "great plot", 5, t + 5 * d, t + 6 * d, 1),
        (6, "train/neg/1_2.txt", None, None, t + d, t + 7 * d, 1),
        (7, "test/1.txt", "unlabelled film", 5, t, t + 7 * d, 1),
    ]
    want = [("dull", 1), ("great", 1), ("plot", 2)]
    for order in (rows, rows[::-1]):
        base = tempfile.mkdtemp(prefix="stream-")
        landing, sink = os.path.join(base, "landing"), os.path.join(base, "sink")
        for half in (order[:4], order[4:]):  # the second run resumes where the first stopped
            spark.createDataFrame(half, rs.REVIEW_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            term_stream.run_stream_document_frequency(
                spark, landing, sink, os.path.join(base, "checkpoint")).awaitTermination()
        got = term_stream.document_frequency_sink(spark, sink).orderBy("term").collect()
        assert [(r.term, r.doc_freq) for r in got] == want
        assert abs(got[2].idf) < 1e-12  # two documents, and both hold the word


def test_document_frequencies_keep_no_state_for_each_path(spark, tmp_path):
    t, d = dt.datetime(2026, 3, 1), dt.timedelta(hours=1)
    landing, sink = str(tmp_path / "landing"), str(tmp_path / "sink")
    versions = [("good film", t), ("good cast", t + 2 * d), ("late plot", t + d), ("good cast", t + 2 * d), (None, t + 3 * d), ("new plot", t + 4 * d)]
    seen = []
    for i, (body, modified) in enumerate(versions):
        row = (3 if i == 1 else i, "train/pos/1_9.txt", body, None, modified, t, 1)
        spark.createDataFrame([row], rs.REVIEW_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = term_stream.run_stream_document_frequency(spark, landing, sink, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
        seen.append({r.term: r.doc_freq for r in term_stream.document_frequency_sink(spark, sink).collect()})
    cast = {"good": 1, "cast": 1}
    assert seen == [{"good": 1, "film": 1}, cast, cast, cast, {}, {"new": 1, "plot": 1}]
