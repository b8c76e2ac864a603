"""Continuous ingestion of arriving tool output into the records and quarantine tables.

Each micro-batch is parsed exactly as the batch ingestion does (see
:mod:`mimeaccord.plans.ingest`) and appended to the same table layout. A row equal to
one already written is not written again: copies share ``received_at``, so the batch is
checked against the rows already stored for the arrival days it touches only (a
partition-pruned anti join), never against the whole table. The check also makes a
replayed batch after a crash write nothing twice, so progress in the checkpoint and the
tables never disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mimeaccord.operators.delivery import LINE_KEY
from mimeaccord.operators.history import utc_day
from mimeaccord.plans.ingest import arranged_distinct, read_ingested, read_records, sorted_lines, write_ingested
from mimeaccord.sources.tables import stream_table
from mimeaccord.workspace import new_work_dir


def ingest_batch(spark: SparkSession, target_dir: str):
    """foreachBatch function appending one micro-batch to ``target_dir``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("received_date", utc_day(F.col("received_at")))
        days = [r["received_date"] for r in dated.select("received_date").distinct().collect()]
        existing = read_ingested(spark, target_dir, days)
        if existing is not None:
            seen = existing.select(*LINE_KEY, "received_date")
            dated = dated.join(seen, [*LINE_KEY, "received_date"], "left_anti")
        # Laid out last, so that a day is written as a few files.
        fresh = arranged_distinct(spark, dated.select(batch.columns))
        write_ingested(sorted_lines(fresh), target_dir, mode="append")

    return handle


def start(
    spark: SparkSession, lines: DataFrame, target_dir: str, checkpoint_dir: str, available_now: bool = True, **trigger
) -> StreamingQuery:
    """Start ingesting ``lines`` into ``target_dir``; ``available_now`` stops when caught up."""
    writer = lines.writeStream.foreachBatch(ingest_batch(spark, target_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    return writer.start()


def streaming_ingest_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``ident_lines`` into new tables to the end and return the records table."""
    work = new_work_dir(spark, "streaming-ingest")
    query = start(spark, stream_table(spark, folder, "ident_lines"), f"{work}/tables", f"{work}/checkpoint")
    query.awaitTermination()
    return read_records(spark, f"{work}/tables")
