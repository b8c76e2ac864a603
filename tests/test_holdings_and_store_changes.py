"""Format profiles, checksum audits, and changes to a verdict store that is already in use."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mimeaccord.plans import holdings, incremental, reference_sql
from mimeaccord.sources.tables import ident_lines, ident_runs
from tests.compare import assert_same_bag, duckdb_rows, spark_rows

LINES = "run_id long, file_name string, line_no long, line string, received_at timestamp"
CASES = [
    (holdings.format_profile_job, reference_sql.FORMAT_PROFILE_SQL),
    (holdings.checksum_audit_job, reference_sql.CHECKSUM_AUDIT_SQL),
    (incremental.tool_backfill_job, reference_sql.PAIRWISE_AGREEMENT_ANY_TOOLS_SQL),
    (incremental.withdraw_runs_job, reference_sql.VERDICTS_WITHOUT_RERUNS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, reference):
    folder = request.getfixturevalue(which)
    assert_same_bag(spark_rows(job(spark, folder)), duckdb_rows(folder, reference))


def made_lines(spark, said: list[tuple[int, str]]):
    """One line a day, each ``(run, fields separated by spaces)``; the lines are made up."""
    rows = [(run, "f", i, line.replace(" ", "\t"), datetime(2024, 3, i, tzinfo=timezone.utc)) for i, (run, line) in enumerate(said, 1)]
    return spark.createDataFrame(rows, LINES)


@pytest.fixture()
def context(spark):
    runs = spark.createDataFrame([(1, 7), (2, 8)], "run_id long, container_id long")
    return runs, spark.createDataFrame([(7, "maps"), (8, "books")], "container_id long, collection string")


def test_format_profile_by_hand(spark, scratch, context):
    lines = made_lines(spark, [
        (1, "a droid mime text/plain"), (1, "a tika mime text/plain"), (1, "a unixfile size 10"), (1, "a unixfile size 12b"),
        (1, "b droid mime text/plain"), (2, "b tika mime text/html"), (3, "c droid mime x"), (1, "d unixfile size 5"),
    ])
    out = os.path.join(scratch, "profile")
    profile = holdings.write_format_profile(lines, *context, out)
    assert set(spark_rows(profile)) == {("maps", "text/plain", 1, 1, 10), ("books", None, 1, 0, 0), (None, None, 1, 0, 0)}
    review = spark.read.parquet(out).where("NOT decided").select("path", "droid", "unixfile", "tika")
    assert set(spark_rows(review)) == {("b", "text/plain", None, "text/html"), ("c", "x", None, None)}


def test_checksum_audit_by_hand(spark, scratch, context):
    lines = made_lines(spark, [(1, "a droid md5 AA"), (1, "b droid md5 aa"), (2, "c tika md5 aa"), (1, "d droid md5 bb"), (1, "d tika md5 cc")])
    out = os.path.join(scratch, "audit")
    audit = holdings.write_checksum_audit(lines, *context, out)
    assert set(spark_rows(audit)) == {("maps", 3, 2, 1, 1), ("books", 1, 1, 0, 0)}
    assert set(spark_rows(spark.read.parquet(f"{out}/copies").select("path"))) == {("a",), ("b",), ("c",)}
    assert set(spark_rows(spark.read.parquet(f"{out}/changed").select("path", "checksum"))) == {("d", "bb"), ("d", "cc")}


def test_added_tool_stays_after_a_restart(spark, tiny_dir, scratch):
    lines = ident_lines(spark, tiny_dir)
    bounds = incremental.month_bounds(lines)
    root = os.path.join(scratch, "store")
    first = incremental.VerdictStore(spark, root)
    assert first.add_tool("ffident", lines)
    incremental.run_batches(first, lines, bounds[:3])
    again = incremental.VerdictStore(spark, root)
    assert again.tools == ("droid", "unixfile", "tika", "ffident") and not again.add_tool("ffident", lines)
    incremental.run_batches(again, lines, bounds[-1:])
    assert_same_bag(spark_rows(again.counts()), duckdb_rows(tiny_dir, reference_sql.PAIRWISE_AGREEMENT_ANY_TOOLS_SQL))
    with pytest.raises(ValueError):
        incremental.VerdictStore(spark, root, prop="puid")


def test_runs_are_withdrawn_in_any_order_and_stay_out(spark, tiny_dir, scratch):
    lines = ident_lines(spark, tiny_dir)
    bounds = incremental.month_bounds(lines)
    store = incremental.VerdictStore(spark, os.path.join(scratch, "store"))
    incremental.run_batches(store, lines, bounds[5:6])
    reruns = ident_runs(spark, tiny_dir).where("run_kind = 'rerun'")
    assert store.withdraw(reruns.where(F.col("run_id") % 2 == 1), lines)
    again = incremental.VerdictStore(spark, os.path.join(scratch, "store"))
    assert again.withdraw(reruns, lines) and not again.withdraw(reruns, lines)
    # Later lines of withdrawn runs are ignored.
    incremental.run_batches(again, lines, bounds[-1:])
    expected = duckdb_rows(tiny_dir, reference_sql.VERDICTS_WITHOUT_RERUNS_SQL)
    assert_same_bag(spark_rows(again.verdicts()), expected)
    agreeing = sum(1 for _, droid, _, tika in expected if droid is not None and droid == tika)
    assert dict(spark_rows(again.counts()))["droid-tika"] == agreeing
