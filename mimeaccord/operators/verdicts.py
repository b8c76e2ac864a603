"""Verdicts: the last result of each tool for each file.

A verdict is the result of a tool's last record for a path in input order. Both
operators are one hash-partitioned aggregation keyed by the path; Spark combines
records map-side first, so a path that occurs very often (even the empty path in a
third of all rows) reaches the shuffle as at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimeaccord.functions.order import ORDER_COLUMNS, stamped
from mimeaccord.settings import DEFAULT_TOOLS


def latest_result(
    records: DataFrame,
    keys: Sequence[str] = ("path", "tool"),
    order: Sequence[str] = ORDER_COLUMNS,
    with_order: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys`` with the ``result`` of its last record.

    ``with_order`` names order columns of that last record to return as well.
    """
    last = records.groupBy(*keys).agg(F.max(stamped(F.col("result"), order)).alias("_last"))
    return last.select(
        *keys,
        F.col("_last.value").alias("result"),
        *[F.col(f"_last.{c}").alias(c) for c in with_order],
    )


def numbered_tools(records: DataFrame, tools: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``records`` of the listed tools with ``tool`` replaced by a column-safe name, and those names.

    Tool names are free text: they may hold dots, differ in case only or equal another
    column's name, so they don't serve as column names themselves.
    """
    names = [f"tool_{i}" for i in range(len(tools))]
    name = F.coalesce(*[F.when(F.col("tool") == tool, F.lit(n)) for tool, n in zip(tools, names)])
    return records.withColumn("tool", name), names


def stamped_verdicts(
    records: DataFrame,
    tools: Sequence[str] = DEFAULT_TOOLS,
    keys: Sequence[str] = ("path",),
    order: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Per ``keys``, one column per tool holding ``struct(order..., value)`` of its last record.

    Null where the tool has no record. Stamped verdicts of disjoint inputs merge with
    ``max``, which lets callers reduce in several steps.
    """
    aggs = [
        F.max(F.when(F.col("tool") == tool, stamped(F.col("result"), order))).alias(tool)
        for tool in tools
    ]
    return records.groupBy(*keys).agg(*aggs)


def unstamp(stamped_df: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """Replace each stamped tool column by its plain value."""
    others = [c for c in stamped_df.columns if c not in tools]
    return stamped_df.select(*others, *[F.col(t).getField("value").alias(t) for t in tools])


def pivot_verdicts(
    records: DataFrame,
    tools: Sequence[str] = DEFAULT_TOOLS,
    keys: Sequence[str] = ("path",),
    order: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """One row per path with each tool's verdict in its own column, null when missing.

    ``records`` should hold only the compared tools and property. Every tool gets its
    column even when it never occurs.
    """
    return unstamp(stamped_verdicts(records, tools, keys, order), tools)


def merge_stamped(
    stamped_df: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS, keys: Sequence[str] = ("path",)
) -> DataFrame:
    """Reduce stamped verdicts to one row per ``keys`` (the later stamp wins)."""
    return stamped_df.groupBy(*keys).agg(*[F.max(t).alias(t) for t in tools])
