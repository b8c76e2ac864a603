"""Batch-by-batch and streaming jobs: same answer as the one-shot queries, across stops.

The streaming tests feed a landing folder with the smallest ident_lines table cut into
four Parquet files in arrival order, stop the query, deliver the rest (and one file
again under a new name, as a re-delivery would), and restart from the checkpoint.
"""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mimeaccord.plans import incremental, queries, reference_sql
from mimeaccord.plans.ingest import ingest_records, read_quarantine, read_records
from mimeaccord.sources.tables import ident_lines
from mimeaccord.streaming import agreement as streaming_agreement
from mimeaccord.streaming import hourly as streaming_hourly
from mimeaccord.streaming import ingest as streaming_ingest
from tests.compare import assert_same_bag, duckdb_rows, spark_rows


def test_incremental_store_survives_stops_and_failed_batches(spark, tiny_dir, scratch, monkeypatch):
    lines = ident_lines(spark, tiny_dir)
    bounds = incremental.month_bounds(lines)
    assert len(bounds) >= 4
    root = os.path.join(scratch, "store")

    assert incremental.run_batches(incremental.VerdictStore(spark, root), lines, bounds, stop_after=2) == 2

    real_mark = incremental.VerdictStore._mark

    def failing_mark(self, mark):
        raise RuntimeError("stopped before the batch was complete")

    monkeypatch.setattr(incremental.VerdictStore, "_mark", failing_mark)
    with pytest.raises(RuntimeError):
        incremental.run_batches(incremental.VerdictStore(spark, root), lines, bounds)
    monkeypatch.setattr(incremental.VerdictStore, "_mark", real_mark)

    resumed = incremental.VerdictStore(spark, root)
    assert resumed.last["batch"] == 1
    incremental.run_batches(resumed, lines, bounds)
    newest = lines.select(F.max(F.unix_micros("received_at"))).first()[0]
    assert resumed.last["read_until"] == newest
    assert_same_bag(spark_rows(resumed.counts()), duckdb_rows(tiny_dir, reference_sql.AGREEMENT_COUNTS_SQL))
    assert_same_bag(spark_rows(resumed.verdicts()), duckdb_rows(tiny_dir, reference_sql.PIVOT_VERDICTS_SQL))


def test_incremental_result_does_not_depend_on_batch_size(spark, tiny_dir, scratch):
    lines = ident_lines(spark, tiny_dir)
    bounds = incremental.month_bounds(lines)
    coarse = bounds[1::3] + ([bounds[-1]] if (len(bounds) - 2) % 3 else [])
    store = incremental.VerdictStore(spark, os.path.join(scratch, "coarse"))
    incremental.run_batches(store, lines, sorted(set(coarse)))
    assert_same_bag(spark_rows(store.counts()), duckdb_rows(tiny_dir, reference_sql.AGREEMENT_COUNTS_SQL))


def test_output_that_arrives_in_a_month_already_read_is_counted(spark, tiny_dir, scratch):
    lines = ident_lines(spark, tiny_dir)
    half = F.col("received_at") < F.lit("2024-07-16").cast("timestamp")
    store = incremental.VerdictStore(spark, os.path.join(scratch, "store"))
    incremental.run_batches(store, lines.where(half), incremental.month_bounds(lines.where(half)))
    before = spark_rows(store.counts())
    again = incremental.VerdictStore(spark, os.path.join(scratch, "store"))
    bounds = incremental.month_bounds(lines)
    incremental.run_batches(again, lines, bounds[::4] + [bounds[-1]])
    assert spark_rows(again.counts()) != before
    assert_same_bag(spark_rows(again.counts()), duckdb_rows(tiny_dir, reference_sql.AGREEMENT_COUNTS_SQL))
    assert_same_bag(spark_rows(again.verdicts()), duckdb_rows(tiny_dir, reference_sql.PIVOT_VERDICTS_SQL))


def test_stored_bytes_follow_the_live_state(spark, tiny_dir, scratch):
    def stored(folder):
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))

    lines = ident_lines(spark, tiny_dir)
    span = lines.select(F.unix_micros(F.min("received_at")), F.unix_micros(F.max("received_at"))).first()
    ends = [span[0] + (span[1] - span[0]) * i // 20 + 1 for i in range(1, 21)]
    bounds = [datetime.fromtimestamp(e / 1e6, timezone.utc) for e in ends[:-1]] + incremental.month_bounds(lines)[-1:]
    many = incremental.VerdictStore(spark, os.path.join(scratch, "many"))
    assert incremental.run_batches(many, lines, bounds) >= 18
    once = incremental.VerdictStore(spark, os.path.join(scratch, "once"))
    incremental.run_batches(once, lines, bounds[-1:])
    assert stored(os.path.join(scratch, "many")) < 5 * stored(os.path.join(scratch, "once"))
    assert_same_bag(spark_rows(many.verdicts()), spark_rows(once.verdicts()))


# Tool names that cannot serve as column names beside each other; made up for the test.
ODD_TOOLS = ("droid", "Droid", "tika 1.4", "path")


@pytest.fixture()
def odd_tool_lines(spark):
    said = {"a": "xxyx", "b": "xyyy", "c": "zzzz"}
    rows = [(1, "f", i, f"{path}\t{tool}\tmime\t{value}") for path, values in said.items() for i, (tool, value) in enumerate(zip(ODD_TOOLS, values), 10 * ord(path))]
    return spark.createDataFrame(rows, "run_id long, file_name string, line_no long, line string").withColumn("received_at", F.lit("2024-03-05").cast("timestamp"))


ODD_COUNTS = {"droid-Droid": 2, "droid-tika 1.4": 1, "droid-path": 2, "Droid-tika 1.4": 2, "Droid-path": 3, "tika 1.4-path": 2}


def test_any_tool_names_work_in_every_form(spark, scratch, odd_tool_lines):
    folder = os.path.join(scratch, "tables")
    odd_tool_lines.write.parquet(f"{folder}/ident_lines.parquet")
    assert dict(spark_rows(queries.pairwise_agreement_any_tools(spark, folder, ODD_TOOLS))) == ODD_COUNTS
    store = incremental.VerdictStore(spark, os.path.join(scratch, "store"), ODD_TOOLS)
    incremental.run_batches(store, odd_tool_lines, incremental.month_bounds(odd_tool_lines))
    assert dict(spark_rows(store.counts())) == ODD_COUNTS
    assert store.verdicts().columns == ["path", *ODD_TOOLS]
    stream = spark.readStream.schema(odd_tool_lines.schema).parquet(f"{folder}/ident_lines.parquet")
    out = os.path.join(scratch, "counts")
    streaming_agreement.start(stream, os.path.join(scratch, "checkpoint"), out, tools=ODD_TOOLS, buckets=4).awaitTermination()
    assert dict(spark_rows(streaming_agreement.latest_counts(spark, out))) == ODD_COUNTS


def test_streaming_state_is_one_row_per_path_and_agreements_can_be_withdrawn(spark, scratch):
    """The lines are made up for the test."""
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "counts")
    schema = "run_id long, file_name string, line_no long, line string, received_at timestamp"

    def count_after(day, lines):
        rows = [(1, "f", i, line, datetime(2024, 3, day, tzinfo=timezone.utc)) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(inbox)
        query = streaming_agreement.start(spark.readStream.schema(schema).parquet(inbox), os.path.join(scratch, "checkpoint"), out)
        query.awaitTermination()
        kept = [(s["operatorName"], s["numRowsTotal"]) for s in query.lastProgress["stateOperators"]]
        return kept, spark_rows(streaming_agreement.latest_counts(spark, out))

    assert count_after(5, ["a\tdroid\tmime\tx", "a\ttika\tmime\tx", "b\tdroid\tmime\tx"]) == ([("stateStoreSave", 2)], [("droid-tika", 1)])
    assert count_after(6, ["a\ttika\tmime\ty"]) == ([("stateStoreSave", 2)], [])


def test_a_path_in_a_third_of_the_rows_is_reduced_before_the_shuffle():
    hot = pd.DataFrame({"path": ["p"] * 900 + [f"q{i}" for i in range(100)], "tool": "droid", "received_us": 1, "run_id": 1, "file_name": "f", "line_no": range(1000), "result": "x"})
    assert len(next(streaming_agreement.last_of_each(iter([hot])))) == 101


@pytest.mark.parametrize(("lines", "records", "rejected"), [(["a\tdroid\tmime\tx"], 1, 0), (["no record"], 0, 1), ([], 0, 0)])
def test_both_ingested_tables_can_be_read_when_one_is_empty(spark, scratch, lines, records, rejected):
    rows = [(1, "f", i, line, datetime(2024, 3, 5, tzinfo=timezone.utc)) for i, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "run_id long, file_name string, line_no long, line string, received_at timestamp")
    target = ingest_records(spark, frame, os.path.join(scratch, "tables"))
    assert (read_records(spark, target).count(), read_quarantine(spark, target).count()) == (records, rejected)


@pytest.fixture()
def landing(spark, tiny_dir, scratch):
    """Four arrival-ordered Parquet files of ident_lines in a staging folder."""
    staging = os.path.join(scratch, "staging")
    ident_lines(spark, tiny_dir).repartitionByRange(4, "received_at", "run_id", "file_name", "line_no").write.parquet(
        staging
    )
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    assert len(files) == 4
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    schema = spark.read.parquet(staging).schema

    def deliver(names):
        for name in names:
            shutil.copy(os.path.join(staging, files[name[0]]), os.path.join(inbox, name[1]))

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)

    return deliver, stream


def test_streaming_counts_restart_from_checkpoint(spark, tiny_dir, scratch, landing):
    deliver, stream = landing
    checkpoint, out = os.path.join(scratch, "checkpoint"), os.path.join(scratch, "counts")
    deliver([(0, "a.parquet"), (1, "b.parquet")])
    streaming_agreement.start(stream(), checkpoint, out).awaitTermination()
    first = spark_rows(streaming_agreement.latest_counts(spark, out))
    deliver([(2, "c.parquet"), (3, "d.parquet"), (0, "a-again.parquet")])
    streaming_agreement.start(stream(), checkpoint, out).awaitTermination()
    final = spark_rows(streaming_agreement.latest_counts(spark, out))
    assert first != final
    assert_same_bag(final, duckdb_rows(tiny_dir, reference_sql.AGREEMENT_COUNTS_SQL))


def test_streaming_ingest_restarts_without_loss_or_copies(spark, tiny_dir, scratch, landing):
    deliver, stream = landing
    checkpoint, target = os.path.join(scratch, "checkpoint"), os.path.join(scratch, "tables")
    deliver([(0, "a.parquet"), (1, "b.parquet")])
    streaming_ingest.start(spark, stream(), target, checkpoint).awaitTermination()
    deliver([(2, "c.parquet"), (3, "d.parquet"), (1, "b-again.parquet")])
    streaming_ingest.start(spark, stream(), target, checkpoint).awaitTermination()
    assert_same_bag(spark_rows(read_records(spark, target)), duckdb_rows(tiny_dir, reference_sql.INGEST_RECORDS_SQL))
    quarantined = read_quarantine(spark, target)
    distinct_lines = ident_lines(spark, tiny_dir).dropDuplicates(["run_id", "file_name", "line_no"]).count()
    assert read_records(spark, target).count() + quarantined.count() == distinct_lines
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_hourly_counts_close_hours_and_count_record_lines(spark, tiny_dir, scratch, landing):
    deliver, stream = landing
    deliver([(0, "a.parquet"), (1, "b.parquet"), (2, "c.parquet"), (3, "d.parquet")])
    out, checkpoint = os.path.join(scratch, "hours"), os.path.join(scratch, "checkpoint")
    streaming_hourly.start(stream(), out, checkpoint).awaitTermination()
    hours = streaming_hourly.read_hours(spark, out)
    assert hours.where(F.col("hour_end") != F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).count() == 0
    closed = {(h, tool): n for h, _, tool, n in spark_rows(hours)}
    expected = {
        (h, tool): n
        for h, tool, n in duckdb_rows(
            tiny_dir,
            reference_sql.RECORDS_SQL.replace(
                "SELECT run_id, file_name, line_no, received_at, path, tool, property, result FROM records",
                "SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS h, tool, count(*) FROM records GROUP BY ALL",
            ),
        )
    }
    assert closed, "no hour was closed"
    # Lines later than the allowance for an already closed hour are not counted.
    assert all(n <= expected[key] for key, n in closed.items())
    assert sum(closed.values()) >= 0.5 * sum(expected.values())


def test_streaming_counts_leave_the_session_state_store_setting_alone(spark, scratch, landing):
    deliver, stream = landing
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    deliver([(0, "a.parquet")])
    streaming_agreement.start(stream(), os.path.join(scratch, "checkpoint"), os.path.join(scratch, "counts")).awaitTermination()
    assert spark.conf.get(key, None) == before


def test_hourly_counts_in_one_batch_are_exact(spark, tiny_dir):
    got = spark_rows(streaming_hourly.streaming_hourly_line_counts_query(spark, tiny_dir))
    assert_same_bag(got, duckdb_rows(tiny_dir, reference_sql.STREAMING_HOURLY_LINE_COUNTS_SQL))
