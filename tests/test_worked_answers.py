"""Reports over a few files whose answers were worked out by hand. All lines are made up."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mimeaccord.plans import queries
from tests.compare import spark_rows

LINES = "run_id long, file_name string, line_no long, line string, received_at timestamp"
RUNS = "run_id long, container_id long, started_at timestamp, finished_at timestamp, tool_versions array<string>"
ARCHIVES = "container_id long, collection string, declared_members int, container_format string"


def day(n: int) -> datetime:
    return datetime(2024, 3, n, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Two runs of one archive: the second has a newer tika that changes one verdict."""
    said = [
        (1, 1, "z/a.txt droid text/plain"), (1, 2, "z/a.txt unixfile text/plain"), (1, 3, "z/a.txt tika text/html"),
        (1, 4, "z/b.txt droid text/plain"), (1, 5, "z/b.txt tika Text/Plain"), (1, 6, "z/b.txt unixfile text/plain"),
        (1, 7, "z/c.TXT droid image/png"), (1, 8, "z/c.TXT unixfile image/png"),
        (2, 1, "z/a.txt tika text/plain"), (2, 2, "z/b.txt tika Text/Plain"),
    ]
    rows = [(run, "f", no, "{}\t{}\tmime\t{}".format(*line.split(" ")), day(run)) for run, no, line in said]
    folder = str(tmp_path_factory.mktemp("site"))
    lines = spark.createDataFrame(rows, LINES)
    # The second run's file was loaded twice.
    lines.union(lines.where("run_id = 2")).write.parquet(f"{folder}/ident_lines.parquet")
    runs = [(1, 7, day(1), day(1), ["tika", "tika 1.3", "file 5.0"]), (2, 7, day(2), None, ["tika 1.4"])]
    spark.createDataFrame(runs, RUNS).write.parquet(f"{folder}/ident_runs.parquet")
    spark.createDataFrame([(7, "maps", 5, "zip")], ARCHIVES).write.parquet(f"{folder}/containers.parquet")
    return folder


def test_version_shift(spark, site):
    assert spark_rows(queries.tool_version_mime_shift(spark, site)) == [("tika", "1.3", "1.4", "text/html", "text/plain", 1)]


def test_dissent(spark, site):
    assert set(spark_rows(queries.tool_dissent_by_type(spark, site))) == {
        ("tika", "text/plain", 2, 1, 1, 0), ("tika", "image/png", 1, 0, 0, 1),
        ("droid", "text/plain", 1, 1, 0, 0), ("unixfile", "text/plain", 1, 1, 0, 0),
    }


def test_extension_mismatch(spark, site):
    assert spark_rows(queries.extension_mismatches(spark, site)) == [("z/c.TXT", "txt", "image/png", "text/plain")]


def test_rerun_changes(spark, site):
    assert spark_rows(queries.rerun_changes(spark, site)) == [("z/a.txt", "tika", 1, 2, "text/html", "text/plain")]


def test_daily_counts(spark, site):
    first, second = (d.date() for d in (day(1), day(2)))
    assert set(spark_rows(queries.daily_agreement_counts(spark, site))) == {
        (first, "droid-unixfile", 3), (second, "droid-unixfile", 3), (second, "droid-tika", 1), (second, "unixfile-tika", 1),
    }


def test_completeness_and_deliveries(spark, site):
    assert spark_rows(queries.container_completeness(spark, site)) == [(7, 5, 3, 2)]
    assert spark_rows(queries.duplicate_deliveries(spark, site)) == [(2, "f", 2, 4, 2)]
    summary = queries.run_delivery_summary(spark, site).select("run_id", "files", "lines", "rows", "late_files")
    assert set(spark_rows(summary)) == {(1, 1, 8, 8, 0), (2, 1, 2, 4, None)}


def test_lines_of_a_long_file_are_counted_without_a_row_per_line(spark):
    from mimeaccord.operators.delivery import duplicate_deliveries

    lines = spark.range(1, 70_001).select(F.lit(1).cast("long").alias("run_id"), F.lit("f").alias("file_name"), F.col("id").alias("line_no"), F.current_timestamp().alias("received_at"))
    found = duplicate_deliveries(lines.union(lines.where("line_no <= 5")))
    assert spark_rows(found) == [(1, "f", 70_000, 70_005, 5)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.split("\n") if "Exchange hashpartitioning" in x and "line_no" in x]
