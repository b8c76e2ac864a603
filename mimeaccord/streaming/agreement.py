"""Running per-pair agreement counts over a stream of tool output.

Each compared tool's last record per path is kept in streaming state; a newer record
replaces it, whatever the micro-batch it arrives in, and can withdraw an agreement. Each
trigger counts the agreeing paths of all verdicts in the state and publishes the whole counts
table. State and progress live in the checkpoint folder: a restarted query resumes from the
last committed batch without losing or counting a change twice.

The state is a streaming aggregation by path, held in RocksDB (off the JVM heap), so no path
costs a call to Python. Records are reduced to the last of each (path, tool) before the
shuffle, so a path in a large share of the rows does not fill one task. As a trigger reads the
whole state, its time grows with the paths seen so far: few large triggers suit it better than many small ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from mimeaccord.functions.order import ORDER_COLUMNS
from mimeaccord.operators.agreement import count_agreements
from mimeaccord.operators.records import compared_records
from mimeaccord.operators.verdicts import numbered_tools, stamped_verdicts, unstamp
from mimeaccord.settings import DEFAULT_TOOLS, MIME, pair_labels
from mimeaccord.sources.tables import stream_table
from mimeaccord.workspace import new_work_dir

_STAMP_COLUMNS = ("received_us", "run_id", "file_name", "line_no")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def last_of_each(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each chunk without the records that a later one of the same path and tool replaces."""
    for pdf in chunks:
        # Most records have no rival in their chunk; only the others are sorted.
        rivals = pdf.duplicated(["path", "tool"], keep=False)
        last = pdf[rivals].sort_values(list(_STAMP_COLUMNS), kind="stable").drop_duplicates(["path", "tool"], keep="last")
        yield pd.concat([pdf[~rivals], last]) if len(last) else pdf


def running_verdicts(lines: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS, prop: str = MIME) -> tuple[DataFrame, list[str]]:
    """Streaming ``path`` and one column per tool with its stamped last record, and the names of these columns."""
    numbered, names = numbered_tools(compared_records(lines, tools, prop, keep=ORDER_COLUMNS), tools)
    records = numbered.select(
        "path",
        "tool",
        F.unix_micros("received_at").alias("received_us"),
        "run_id",
        "file_name",
        "line_no",
        "result",
    )
    return stamped_verdicts(records.mapInPandas(last_of_each, records.schema), names, order=_STAMP_COLUMNS), names


def publish_counts(output_dir: str, names: Sequence[str], labels: Sequence[str]):
    """foreachBatch sink: each trigger's complete table into its own batch folder.

    Pairs without an agreeing path are written with ``n = 0``, so no trigger's table is empty.
    """

    def publish(verdicts: DataFrame, batch_id: int) -> None:
        target = f"{output_dir}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"
        found = count_agreements(unstamp(verdicts, names), names, labels=labels)
        every = verdicts.sparkSession.createDataFrame([(label, 0) for label in labels], "pair string, n long")
        counts = found.union(every).groupBy("pair").agg(F.sum("n").alias("n"))
        counts.coalesce(1).write.mode("errorifexists").parquet(target)

    return publish


def start(
    lines: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    available_now: bool = True,
    tools: Sequence[str] = DEFAULT_TOOLS,
    prop: str = MIME,
    buckets: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Start the counting query; ``available_now`` processes what has arrived, then stops.

    The state is divided into ``buckets`` by path, by default as many as the session's shuffle partitions.
    A query is always restarted with the tools, property and buckets it was begun with.
    """
    verdicts, names = running_verdicts(lines, tools, prop)
    writer = (
        verdicts.writeStream.outputMode("complete")
        .foreachBatch(publish_counts(output_dir, names, pair_labels(tools)))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
    if buckets is not None:
        settings["spark.sql.shuffle.partitions"] = str(buckets)
    return _start_with(lines.sparkSession, writer, settings)


def _start_with(spark: SparkSession, writer, settings: dict[str, str]) -> StreamingQuery:
    """Start with ``settings``; the session's own are restored after.

    A query takes its configuration from a copy of the session made when it starts
    (and from its checkpoint on restart), so the settings apply to this query only.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def latest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The most recently published counts table (pairs with ``n > 0``)."""
    try:
        published = spark.read.parquet(output_dir)
    except AnalysisException:
        return spark.createDataFrame([], "pair string, n long")
    newest = published.agg(F.max("batch").alias("batch"))
    latest = published.join(newest, "batch")
    one_attempt = latest.agg(F.max("attempt").alias("attempt"))
    return latest.join(one_attempt, "attempt").where(F.col("n") > 0).select("pair", "n")


def streaming_agreement_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``ident_lines`` through the counting query to the end and return the counts."""
    work = new_work_dir(spark, "streaming-counts")
    query = start(stream_table(spark, folder, "ident_lines"), f"{work}/checkpoint", f"{work}/counts")
    query.awaitTermination()
    return latest_counts(spark, f"{work}/counts")
