"""Pieces that several corpus operators share."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mimeaccord.operators.context import sized_lookup
from mimeaccord.workspace import new_work_dir

# Bytes of a text that are split into words at a time, so a very long text needs little memory.
BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def written(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the session's shared work folder and read back.

    Cuts the lineage with files every executor can read, so a lost executor costs only
    its running tasks.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 5 == 0, F.lit(True))


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of ``key``.

    Labels with fewer rows keep them all. Only the counts per label reach Spark's driver.
    """
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(label) == F.lit(row[0]), F.lit(min(1.0, per_label / row["count"]))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return rows.where(draw < share)


def map_batches(
    frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: StructType | str
) -> DataFrame:
    """``function`` applied to each Arrow batch of ``frame``."""

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            made = function(batch)
            if made is not None and made.num_rows:
                yield made

    return frame.mapInArrow(batches, schema)


def text_blocks(data: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """``data`` in consecutive pieces of about ``size`` bytes, cut only at ASCII white space."""
    start = 0
    while len(data) - start > size:
        end = max(data.rfind(c, start, start + size) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
        if end <= start:
            found = [p for p in (data.find(bytes([c]), start + size) for c in WHITE_SPACE) if p >= 0]
            end = min(found, default=len(data))
        yield data[start:end]
        start = end
    yield data[start:]


def without_copies(docs: DataFrame) -> tuple[DataFrame, bool]:
    """``docs`` with one row of those equal in ``doc_id`` and ``text``, and whether any id stands in several rows.

    Only rows whose id is not unique are compared with each other; those without an id by their text.
    """
    ids = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if ids.isEmpty():
        return docs, False
    repeated, _ = sized_lookup(ids)
    # Packed into one column, so that no name can clash.
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.xxhash64("text").alias("text"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    several = rows.join(repeated, same, "left_semi").withColumn("id", F.col("row.doc_id")).dropDuplicates(["id", "text"])
    return rows.join(repeated, same, "left_anti").select("row.*").union(several.select("row.*")), True


def ranked_in_groups(rows: DataFrame, group: str, key: str, rows_per_bucket: int = 2048) -> DataFrame:
    """``rows`` with ``_rank``: a gapless position from 0 within ``group``, in the order of a hash of ``key``.

    A group may hold any share of the rows: its rows are dealt into hash ranges that are
    ranked apart and then shifted by the sizes of the ranges before them. ``rows`` is
    read twice, so it should be a stored table. Rows equal in ``key`` get different positions.
    """
    buckets = max(1, math.ceil(rows.count() / rows_per_bucket))
    order = F.pmod(F.xxhash64(F.lit("rank"), F.col(key)), F.lit(1 << 52))
    dealt = rows.withColumns({"_order": order, "_bucket": F.floor(order / F.lit((1 << 52) / buckets)).cast("long")})
    sizes = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"),
    )
    local = Window.partitionBy(group, "_bucket").orderBy("_order", key)
    numbered = dealt.withColumn("_local", F.row_number().over(local) - 1)
    joined = numbered.join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of")))
    return joined.withColumn("_rank", F.col("_shift") + F.col("_local")).drop(
        "_order", "_bucket", "_group", "_of", "_shift", "_local"
    )


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)
