"""Cheaper answers for very large inputs: sketches, hashed keys and review samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mimeaccord.functions.order import ORDER_COLUMNS
from mimeaccord.operators.agreement import count_agreements, pair_verdict_rows
from mimeaccord.operators.verdicts import pivot_verdicts
from mimeaccord.settings import DEFAULT_TOOLS

# Relative standard deviation of the HyperLogLog++ sketch; 64 Ki registers.
DISTINCT_RSD = 0.005
# Binary logarithm of the entries in a Theta sketch: exact up to 65,536 files, then within about 0.4 %.
SKETCH_LOG_ENTRIES = 16


def approx_distinct_paths(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``files``: HyperLogLog++ estimate of the distinct paths, one sketch per task merged."""
    return records.agg(F.approx_count_distinct("path", rsd).cast("double").alias("files"))


def daily_file_sketches(records: DataFrame) -> DataFrame:
    """``day, files``: a Theta sketch of the distinct paths that arrived on each day.

    At most half a megabyte a day. Once stored, the files of any span of days can be counted
    from it, as by :func:`files_by_period`, without reading the records again.
    """
    return records.groupBy(F.to_date("received_at").alias("day")).agg(F.theta_sketch_agg("path", SKETCH_LOG_ENTRIES).alias("files"))


def files_by_period(sketches: DataFrame, unit: str = "month") -> DataFrame:
    """``period, files, returning``: distinct files per period, and those also in the period with deliveries before it.

    ``sketches`` is a table of :func:`daily_file_sketches`; ``unit`` is one that ``date_trunc`` knows.
    Records without an arrival time form a period of their own, a null one, with which nothing is compared.
    """
    period = F.date_trunc(unit, "day").cast("date").alias("period")
    united = sketches.groupBy(period).agg(F.theta_union_agg("files", SKETCH_LOG_ENTRIES).alias("sketch"))
    # One row per period: their number grows with the time covered only.
    before = F.lag("sketch").over(Window.partitionBy(F.col("period").isNull()).orderBy("period"))
    compared = united.withColumn("before", before)
    returning = F.when(F.col("before").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("sketch", "before")))
    return compared.select("period", F.theta_sketch_estimate("sketch").alias("files"), F.coalesce(returning, F.lit(0)).cast("long").alias("returning"))


def approx_agreement_counts(
    records: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS, order: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """``pair, n`` with paths and results replaced by 64-bit hashes before the shuffle.

    Paths may be kilobytes long; digests take their place in the shuffle, beside each
    record's place in the input order (with its file name). Scan and parsing cost the
    same as for exact counts.
    The count is off only when two different paths or results share a digest: about
    n^2 / 2^65 colliding pairs for n distinct paths, i.e. 0.03 for a billion paths and
    about a thousand (a relative error near 1e-8) for 2e11.
    """
    hashed = records.select(
        F.xxhash64("path").alias("path"),
        "tool",
        F.xxhash64("result").alias("result"),
        *order,
    )
    counts = count_agreements(pivot_verdicts(hashed, tools, order=order), tools)
    return counts.select("pair", F.col("n").cast("double"))


def sample_files(
    verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS, per_group: int = 20, seed: int = 17
) -> DataFrame:
    """A uniform sample of files per pair, separately for agreeing and disagreeing files.

    Files judged by both tools of a pair are ranked by a seeded hash of the path, which
    orders them randomly and reproducibly; the first ``per_group`` of each (pair,
    status) are kept. The rank limit is applied per task before the shuffle.
    """
    rows = pair_verdict_rows(verdicts, tools).withColumn(
        "status", F.when(F.col("result_a") == F.col("result_b"), F.lit("agree")).otherwise(F.lit("disagree"))
    )
    w = Window.partitionBy("pair", "status").orderBy(F.xxhash64(F.lit(seed), "path"), "path")
    ranked = rows.withColumn("sample_rank", F.row_number().over(w))
    return ranked.where(F.col("sample_rank") <= per_group).select(
        "pair", "status", F.col("sample_rank").cast("int"), "path", "result_a", "result_b"
    )
