"""Reading folders of identification text files and writing TSV reports.

Every file here is written by the test into a fresh temporary folder; the lines are
made up for the tests.
"""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from mimeaccord.plans import jobs
from mimeaccord.sources.sinks import write_sorted_tsv, write_tsv
from mimeaccord.sources.textfiles import scan_lines
from mimeaccord.workspace import new_work_dir


def put(folder: str, name: str, data: bytes) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)
    return path


def lines_of(spark, folder):
    return Counter(row["line"] for row in scan_lines(spark, folder).collect())


def test_line_endings_mixed_and_no_final_newline(spark, scratch):
    put(scratch, "a.tsv", b"one\ntwo\r\nthree\rfour")
    assert lines_of(spark, scratch) == Counter(["one", "two", "three", "four"])


def test_hidden_files_and_folders_are_skipped(spark, scratch):
    put(scratch, "data.tsv", b"kept\n")
    put(scratch, "_SUCCESS", b"")
    put(scratch, "_logs/history.tsv", b"skipped\n")
    put(scratch, ".x", b"skipped\n")
    assert lines_of(spark, scratch) == Counter(["kept"])


def test_gzip_files_and_glob_paths_are_read(spark, scratch):
    put(scratch, "a.tsv.gz", gzip.compress(b"zipped\n"))
    put(scratch, "b.tsv", b"plain\n")
    assert lines_of(spark, scratch) == Counter(["zipped", "plain"])
    assert lines_of(spark, os.path.join(scratch, "*.gz")) == Counter(["zipped"])


def test_invalid_utf8_is_replaced_and_bom_dropped(spark, scratch):
    put(scratch, "a.tsv", b"\xef\xbb\xbffirst\nbad\xff\xfebyte\n")
    assert lines_of(spark, scratch) == Counter(["first", "bad\ufffd\ufffdbyte"])


def test_empty_folder_gives_no_rows_and_missing_folder_fails(spark, scratch):
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert scan_lines(spark, empty).count() == 0
    with pytest.raises(AnalysisException):
        scan_lines(spark, os.path.join(scratch, "missing")).count()


def test_subfolders_are_read_without_extra_columns(spark, scratch):
    put(scratch, "top.tsv", b"top\n")
    put(scratch, "k=1/inner.tsv", b"inner\n")
    put(scratch, "sub/deeper.tsv", b"deeper\n")
    df = scan_lines(spark, scratch)
    assert "k" not in df.columns
    assert lines_of(spark, scratch) == Counter(["top", "inner", "deeper"])


def test_records_of_one_file_spread_over_parts_are_grouped(spark, scratch):
    src = os.path.join(scratch, "in")
    put(src, "part-1.tsv", b"a\tdroid\tmime\tx\nb\ttika\tmime\ty\n")
    put(src, "part-2.tsv", b"a\ttika\tmime\tx\nb\tunixfile\tmime\ty\n")
    got = Counter(row["pair"] for row in jobs.folder_markers(spark, src).collect())
    assert got == Counter(["droid-tika", "unixfile-tika"])


@pytest.mark.parametrize("split_bytes", ["64", "1000", "134217728"])
def test_last_repeat_wins_whatever_the_split_size(spark, scratch, split_bytes):
    src = os.path.join(scratch, "in")
    filler = b"".join(b"p%05d\tfido\tpuid\tfmt/1\n" % i for i in range(400))
    put(src, "1-first.tsv", filler + b"a\tdroid\tmime\ty\n" + filler + b"a\tdroid\tmime\tx\n")
    put(src, "2-second.tsv", b"a\ttika\tmime\tx\n" + filler)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = Counter(row["pair"] for row in jobs.folder_markers(spark, src).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == Counter(["droid-tika"])


def test_sink_writes_keys_byte_for_byte(spark, scratch):
    rows = spark.createDataFrame([("", 1), (" padded ", 2), ('say "hi"', 3)], "key string, n long")
    out = write_tsv(rows, output_root=os.path.join(scratch, "output"))
    assert lines_of(spark, out) == Counter(["\t1", " padded \t2", 'say "hi"\t3'])


def test_existing_output_folder_is_not_overwritten(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([("k", 1)], "key string, n long")
    root = os.path.join(scratch, "output")
    monkeypatch.setattr("mimeaccord.sources.sinks.time.time", lambda: 1_700_000_000.0)
    first = write_tsv(rows, output_root=root)
    with pytest.raises(AnalysisException):
        write_tsv(spark.createDataFrame([("other", 2)], "key string, n long"), output_root=root)
    assert lines_of(spark, first) == Counter(["k\t1"])


def test_sorted_report_is_one_file_in_byte_order(spark, scratch):
    keys = ["b", "", "Z", "a", "\u00e9", "A"] + [f"k{i:04d}" for i in range(300)]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, n long").repartition(7)
    out = write_sorted_tsv(rows, output_root=os.path.join(scratch, "output"))
    parts = [f for f in os.listdir(out) if not f.startswith((".", "_"))]
    assert len(parts) == 1
    written = [line.split("\t")[0] for line in open(os.path.join(out, parts[0]), encoding="utf-8").read().split("\n")[:-1]]
    assert [k.encode() for k in written] == sorted(k.encode() for k in keys)


def test_report_job_equals_counting_the_agreement_markers(spark, scratch):
    src = os.path.join(scratch, "in")
    put(src, "x.tsv", b"a\tdroid\tmime\tx\na\tunixfile\tmime\tx\na\ttika\tmime\tx\nb\tdroid\tmime\ty\nb\ttika\tmime\ty\n")
    markers_dir, report_dir = jobs.agreement_report_job(spark, src, os.path.join(scratch, "output"))
    report = [(r["key"], r["n"]) for r in jobs.read_sorted_report(spark, report_dir).collect()]
    assert report == [("droid-tika", 2), ("droid-unixfile", 1), ("unixfile-tika", 1)]
    assert Counter(r["pair"] for r in jobs.read_report(spark, markers_dir, key="pair").collect()) == Counter(
        ["droid-tika", "droid-tika", "droid-unixfile", "unixfile-tika"]
    )


def test_file_names_come_back_as_they_are_and_decide_the_order(spark, scratch):
    names = ["b c%20#\u00e9.tsv", "plus+.tsv", "a b.tsv", "a!b.tsv"]
    for name in names:
        put(scratch, name, f"p\tdroid\tmime\t{name}\n".encode())
    assert {r["source"] for r in scan_lines(spark, scratch).collect()} == set(names)
    src = os.path.join(scratch, "order")
    put(src, "a b.tsv", b"p\tdroid\tmime\told\np\ttika\tmime\tnew\n")
    put(src, "a!b.tsv", b"p\tdroid\tmime\tnew\n")
    assert [r["pair"] for r in jobs.folder_markers(spark, src).collect()] == ["droid-tika"]


def test_hidden_folders_are_skipped_at_any_depth_below_the_input(spark, scratch):
    top = os.path.join(scratch, "_in")
    put(top, "k=1/kept.tsv", b"kept\n")
    put(top, "_k=1/x.tsv", b"skipped\n")
    put(top, "sub/.h/x.tsv", b"skipped\n")
    assert lines_of(spark, top) == Counter(["kept"])


def test_keys_with_a_carriage_return_are_read_back_whole(spark, scratch):
    rows = spark.createDataFrame([("a\rb", 1), ("c\r", 2)], "key string, n long")
    out = write_tsv(rows, output_root=os.path.join(scratch, "output"))
    assert {(r["key"], r["n"]) for r in jobs.read_report(spark, out).collect()} == {("a\rb", 1), ("c\r", 2)}


def test_a_cluster_without_a_shared_folder_is_refused(monkeypatch):
    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(Session(), "x")
    Session.sparkContext.master = "local[2]"
    Session.conf = {"spark.checkpoint.dir": "file:/shared"}
    assert new_work_dir(Session(), "x").startswith("file:/shared/")
