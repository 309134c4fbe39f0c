"""Readers and writers: JSON lines, LIBSVM, the corpus table, prediction files, streams."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelsense.plans.file_jobs import run_corpus_upsert, scan_review_folder
from reelsense.sources import jsonl, libsvm
from reelsense.sources.corpus_table import compact, merge_batch, read_corpus
from reelsense.sources.jsonl import scan_review_export
from reelsense.sources.review_files import read_review_folder
from reelsense.sources.text_out import prediction_lines, write_prediction_file


def test_jsonl_validation(spark):
    lines = [
        '{"id": "1", "stars": "7", "label": 1, "review": "Caf\\u00e9 ok"}',
        '﻿  {"review": "x", "label": 0, "id": "2", "stars": 9, "extra": [1]}  ',
        '{"id": "3", "review": "unlabelled"}',
        '{"id": "4", "label": "1", "review": "x"}',
        '{"id": "5", "label": null, "review": "x"}',
        '{"id": "6", "label": 2, "review": "x"}',
        '{"id": "7", "label": 1}',
        '{"id": "8", "label": 1, "review": null}',
        '{"id": "9", "label": 1, "rev',
        '   ',
        '[1, 2]',
    ]
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_id long, line string")
    valid, bad = jsonl.scan_review_export(df)
    got = {r["line_id"]: r for r in valid.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["review"] == "Café ok" and got[1]["stars"] == "7" and got[1]["label"] == 1
    assert got[2]["stars"] == "9" and got[2]["label"] == 0
    assert got[3]["label"] is None and got[3]["stars"] is None
    assert sorted(r["line_id"] for r in bad.collect()) == [4, 5, 6, 7, 8, 9, 11]


def test_libsvm_line_format(spark):
    df = spark.createDataFrame([(1.0, [0, 3], [0.123456789, 2.0]), (0.0, [], [])],
                               "label double, indices array<int>, weights array<double>")
    lines = [r[0] for r in df.select(libsvm.libsvm_line("label", "indices", "weights")).collect()]
    assert lines == ["1 1:0.123457 4:2.000000", "0"]


def test_libsvm_scan_validation(spark):
    lines = ["1 1:0.5 3:1.250000", "+1\t2:1", "-1 4:2", "0.0", "# comment", "", "2 1:1",
             "1 3:1 2:1", "1 2:1 2:1", "1 0:1", "1 262145:1", "1 1:x", "1.0 262144:1.5  "]
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_id long, line string")
    valid, bad = libsvm.scan_libsvm(df)
    got = {r["line_id"]: r for r in valid.collect()}
    assert sorted(got) == [1, 2, 3, 4, 13]
    assert got[1]["indices"] == [0, 2] and got[1]["values"] == [0.5, 1.25] and got[1]["label"] == 1.0
    assert got[3]["label"] == 0.0 and got[4]["indices"] == []
    assert got[13]["indices"] == [262143]
    assert {r["line_id"]: r["reason"] for r in bad.collect()} == {
        7: "bad_label", 8: "indices_not_ascending", 9: "indices_not_ascending",
        10: "index_out_of_range", 11: "index_out_of_range", 12: "bad_field"}


def _listing(spark, rows):
    return spark.createDataFrame(rows, "file_id long, path string, body string, size_bytes long, "
                                       "modified_at timestamp, landed_at timestamp, title_id long")


def _rows():
    t = dt.datetime(2026, 2, 1)
    d = dt.timedelta(days=1)
    return [
        (1, "train/pos/1_9.txt", "old", 3, t, t, 5),
        (2, "train/pos/1_9.txt", "new", 3, t + d, t + 2 * d, 5),
        (2, "train/pos/1_9.txt", "new", 3, t + d, t + 2 * d, 5),
        (3, "test/7.txt", None, None, t, t, None),
        (4, "train/pos/1_9.txt", "tie", 3, t + d, t + 3 * d, 5),
    ]


def test_corpus_upsert_laws(spark):
    rows = _rows()
    results = []
    for order in ([0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [1, 1, 0, 4, 3, 2]):
        table_dir = tempfile.mkdtemp(prefix="corpus-")
        for k, i in enumerate(order):
            merge_batch(_listing(spark, [rows[i]]), table_dir, str(k))
        results.append(sorted(tuple(r) for r in read_corpus(spark, table_dir).collect()))
    assert results[0] == results[1] == results[2]
    got = {r[0]: r for r in results[0]}
    assert got["train/pos/1_9.txt"][1] == 4 and got["train/pos/1_9.txt"][2] == "tie"
    assert got["train/pos/1_9.txt"][6] == 3
    assert got["test/7.txt"][2] is None


def test_compaction_keeps_rows_and_versions(spark):
    rows = _rows()
    whole, table_dir = tempfile.mkdtemp(prefix="corpus-"), tempfile.mkdtemp(prefix="corpus-")
    merge_batch(_listing(spark, rows), whole)
    want = sorted(map(tuple, read_corpus(spark, whole).collect()))
    merge_batch(_listing(spark, rows[1:4]), table_dir)
    compact(spark, table_dir)
    # a replay, a late older version and a new one
    merge_batch(_listing(spark, rows[1:4]), table_dir)
    merge_batch(_listing(spark, rows[:1]), table_dir)
    merge_batch(_listing(spark, rows[4:]), table_dir)
    assert sorted(map(tuple, read_corpus(spark, table_dir).collect())) == want
    for _ in range(2):
        assert sorted(map(tuple, compact(spark, table_dir).collect())) == want
    assert sorted(map(tuple, read_corpus(spark, table_dir).collect())) == want


def test_prediction_file_sorted_and_single(spark):
    df = spark.createDataFrame([("p3", "00042", 1), ("p1", "00007", 0), ("p2", "00042", 0)],
                               "path string, id string, prediction int")
    out = os.path.join(tempfile.mkdtemp(prefix="pred-"), "predictions.txt")
    write_prediction_file(prediction_lines(df), out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as f:
        assert f.read().splitlines() == ["00007 0", "00042 0", "00042 1"]


def test_ingest_from_raw_folders(spark):
    from reelsense.plans.file_jobs import run_ingest_folder

    root = tempfile.mkdtemp(prefix="reviews-")
    files = {
        "train/pos/7_10.txt": "Great film, loved it.",
        "train/neg/7_2.txt": "Dull <br />plot.",
        "train/neg/123.txt": "no separator in the name",
        "train/unsup/9_0.txt": "unlabelled extra",
        "test/00042.txt": "Café naïve",
        "test/00043_7": "no extension",
    }
    for rel, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w", encoding="utf-8") as f:
            f.write(text)
    lab, unl = run_ingest_folder(spark, root, tempfile.mkdtemp(prefix="ingest-"))
    got = {r["path"]: (r["id"], r["stars"], r["label"], r["review"]) for r in lab.collect()}
    assert got == {"train/pos/7_10.txt": ("7", "10", 1, "Great film, loved it."),
                   "train/neg/7_2.txt": ("7", "2", 0, "Dull <br />plot.")}
    assert {r["path"]: r["id"] for r in unl.collect()} == {"test/00042.txt": "00042", "test/00043_7": "00043"}


def test_listings_merged_in_turn_equal_one_merge(spark, data_root, tmp_path):
    listing = os.path.join(data_root, "sf0.001", "review_files.parquet")
    files = spark.read.parquet(listing)
    halves = [str(tmp_path / f"half{i}.parquet") for i in range(2)]
    for i, half in enumerate(halves):
        files.where(F.col("file_id") % 2 == i).write.parquet(half)
    want = sorted(map(str, run_corpus_upsert(spark, listing, str(tmp_path / "once")).collect()))
    for order in (halves, halves[::-1] + halves):
        table = str(tmp_path / f"table{len(order)}")
        for half in order:
            got = run_corpus_upsert(spark, half, table)
        assert sorted(map(str, got.collect())) == want


def test_json_lines_with_text_after_the_object(spark):
    # made-up lines
    lines = ['{"id":"1","review":"x"} garbage', '{"id":"1","review":"x"}{"id":"2","review":"y"}',
             '{"id":"1","review":"x"},{"id":"2","review":"y"}', '{"id":"1","review":"x"} ']
    valid, bad = scan_review_export(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    assert [r.line_id for r in valid.collect()] == [3]
    assert {r.line_id: r.reason for r in bad.collect()} == dict.fromkeys(range(3), "unparsable")


def test_folder_with_spaces_accents_and_an_empty_file(spark, tmp_path):
    root = tmp_path / "my data é+%41"
    want = {"train/pos/1 a_9.txt": "good é", "train/neg/2_1.txt": "", "test/ü+ 3.txt": "so-so\n"}
    for name, body in want.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(body, encoding="utf-8")
    rows = read_review_folder(spark, str(root)).collect()
    assert {r.path: r.body for r in rows} == want and len(rows) == 3
    assert all(r.modified_at and r.size_bytes == len(r.body.encode()) for r in rows)


def test_missing_root_fails_and_odd_names_stay(spark, tmp_path):
    with pytest.raises(Exception, match="no review folder"):
        read_review_folder(spark, str(tmp_path / "none")).collect()
    names = ["train/pos/_1_2.txt", "train/pos/.3_4", "train/neg/5_6.txt.bak", "train/pos/extra/7_8.txt", "test/_"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"a\r\n \xc3\xa9\n")
    rows = scan_review_folder(spark, str(tmp_path)).collect()
    assert {(r.corpus, r.path, r.id, r.stars, r.label) for r in rows} == {
        ("labelled", names[0], "", "1", 1), ("labelled", names[1], ".3", "4", 1), ("labelled", names[2], "5", "6", 0),
        ("unlabelled", names[4], "", None, None)}
    assert {r.review for r in rows} == {"a\r\n \u00e9\n"} and len(rows) == 4
