"""Lines per tool and hour of arrival, as a stream with a lateness allowance.

Record lines are counted per tool (as written) and per hour of ``received_at``. The
watermark trails the latest arrival by the allowance; an hour is published once the
watermark has passed its end, and lines arriving later than that for a closed hour are
not counted. Only open hours are held in state, so state stays bounded however long
the stream runs. Output is appended to a Parquet folder, one row per closed hour and tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mimeaccord.operators.records import parse_records
from mimeaccord.sources.tables import stream_table
from mimeaccord.workspace import new_work_dir

LATENESS = "6 hours"
OUTPUT_SCHEMA = "hour_start timestamp, hour_end timestamp, tool string, lines long"


def hourly_line_counts(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming ``hour_start, hour_end, tool, lines``."""
    records = parse_records(lines, keep=("received_at",))
    counted = (
        records.withWatermark("received_at", lateness)
        .groupBy(F.window("received_at", "1 hour"), "tool")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counted.select(
        F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "tool", "lines"
    )


def start(
    lines: DataFrame, output_dir: str, checkpoint_dir: str, lateness: str = LATENESS, available_now: bool = True, **trigger
) -> StreamingQuery:
    """Start counting ``lines`` into ``output_dir``; ``available_now`` stops when caught up."""
    writer = (
        hourly_line_counts(lines, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    return writer.start()


def read_hours(spark: SparkSession, output_dir: str) -> DataFrame:
    """The closed hours written so far."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output_dir)


def streaming_hourly_line_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``ident_lines`` to the end and return the hours closed so far."""
    work = new_work_dir(spark, "streaming-hourly")
    query = start(stream_table(spark, folder, "ident_lines"), f"{work}/hours", f"{work}/checkpoint")
    query.awaitTermination()
    return read_hours(spark, f"{work}/hours")
