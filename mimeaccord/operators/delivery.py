"""Delivery checks on raw output: copies, late files, unregistered runs and tools.

Counts of distinct things are built in levels (part of a file, file, run), each a
grouping that Spark combines map-side. A file or run holding a large share of all rows
is therefore spread over many tasks by its finer keys before it is reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mimeaccord.functions.lines import field_count, prepare_line
from mimeaccord.operators.context import sized_lookup

LINE_KEY = ("run_id", "file_name", "line_no")
# Silence that ends a burst of deliveries.
SESSION_GAP_MINUTES = 360


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per ``(run_id, file_name, line_no)``; rows equal in these are copies."""
    return rows.dropDuplicates(list(LINE_KEY))


def _per_file(lines: DataFrame) -> DataFrame:
    """Rows, distinct lines and arrival times per file.

    Line numbers are gathered in bitmaps of 32,768 lines before the shuffle, so no row
    per line is sent.
    """
    parts = lines.groupBy("run_id", "file_name", F.bitmap_bucket_number("line_no").alias("_part")).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))).alias("lines"),
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return parts.groupBy("run_id", "file_name").agg(
        F.sum("lines").alias("lines"),
        F.sum("rows").alias("rows"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """``run_id, file_name, distinct_lines, rows, extra_rows`` for files loaded more than once."""
    files = _per_file(lines)
    return files.where(F.col("rows") > F.col("lines")).select(
        "run_id",
        "file_name",
        F.col("lines").alias("distinct_lines"),
        "rows",
        (F.col("rows") - F.col("lines")).alias("extra_rows"),
    )


def run_delivery_summary(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with output: files, lines, rows, first and last arrival, late files.

    ``late_files`` counts files that arrived after the run's ``finished_at``; it is null
    when the run is unregistered or has no finish time.
    """
    finished = runs.select("run_id", "finished_at")
    files = _per_file(lines).join(finished, "run_id", "left")
    late = F.when(
        F.max("finished_at").isNull(), F.lit(None).cast("long")
    ).otherwise(F.count(F.when(F.col("last_received") > F.col("finished_at"), F.lit(1))))
    return files.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").alias("lines"),
        F.sum("rows").alias("rows"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        late.alias("late_files"),
    )


def unregistered_runs(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, rows, files`` for runs that delivered output but have no registration."""
    per_file = lines.groupBy("run_id", "file_name").agg(F.count(F.lit(1)).alias("rows"))
    per_run = per_file.groupBy("run_id").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))
    return per_run.join(runs.select("run_id"), "run_id", "left_anti")


def rejected_field_counts(lines: DataFrame) -> DataFrame:
    """``fields, n``: distinct non-record lines by their number of fields."""
    counted = lines.select(*LINE_KEY, field_count(prepare_line(F.col("line"))).alias("fields"))
    rejected = distinct_rows(counted.where(F.col("fields") != 4))
    return rejected.groupBy(F.col("fields").cast("int").alias("fields")).agg(F.count(F.lit(1)).alias("n"))


def statement_inventory(records: DataFrame, keys: tuple[str, ...] = ("tool", "property")) -> DataFrame:
    """``keys, records, paths`` over distinct record rows."""
    per_path = distinct_rows(records).groupBy(*keys, "path").agg(F.count(F.lit(1)).alias("records"))
    return per_path.groupBy(*keys).agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("paths"))


def unregistered_tools(records: DataFrame, registry: DataFrame) -> DataFrame:
    """``tool, records, paths`` for tool names the registry does not know (exact match)."""
    known, _ = sized_lookup(registry.select("tool"))
    unknown = records.join(known, "tool", "left_anti")
    return statement_inventory(unknown, ("tool",))


def container_completeness(records: DataFrame, runs: DataFrame, containers: DataFrame) -> DataFrame:
    """Declared member counts against distinct identified paths per container.

    Runs too many to broadcast are joined by shuffle, after records are reduced per run.
    """
    lookup, small = sized_lookup(runs.select("run_id", "container_id"))
    run_paths = records.select("run_id", "path")
    owned = (run_paths if small else run_paths.distinct()).join(lookup, "run_id")
    identified = owned.select("container_id", "path").distinct().groupBy("container_id").agg(
        F.count(F.lit(1)).alias("identified_files")
    )
    joined = containers.select("container_id", "declared_members").join(identified, "container_id", "left")
    files = F.coalesce(F.col("identified_files"), F.lit(0).cast("long"))
    return joined.select(
        "container_id",
        "declared_members",
        files.alias("identified_files"),
        (F.col("declared_members").cast("long") - files).alias("gap"),
    )


def delivery_sessions(records: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """``tool, first_received, last_received, records, silent_seconds``: each tool's bursts of output.

    A burst ends where nothing arrives for more than ``gap_minutes`` (at least 1). ``silent_seconds`` is the
    time since the tool's burst before, null for its first. Records without an arrival time are in no burst.

    Arrivals are counted per minute first, so that what a tool's window holds grows with the
    time covered and not with the records.
    """
    if gap_minutes < 1:
        raise ValueError("bursts are told apart by a silence of a minute or more")
    timed = records.where(F.col("received_at").isNotNull())
    minutes = timed.groupBy("tool", F.date_trunc("minute", "received_at").alias("_minute")).agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"), F.count(F.lit(1)).alias("_records")
    )
    by_time = Window.partitionBy("tool").orderBy("_minute")
    silence = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_time))
    starts = F.coalesce((silence > gap_minutes * 60_000_000).cast("int"), F.lit(1))
    marked = minutes.withColumns({"_silence": silence, "_starts": starts})
    numbered = marked.withColumn("_session", F.sum("_starts").over(by_time))
    return numbered.groupBy("tool", "_session").agg(
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
        F.sum("_records").alias("records"),
        F.floor(F.max(F.when(F.col("_starts") == 1, F.col("_silence"))) / 1_000_000).alias("silent_seconds"),
    ).drop("_session")
