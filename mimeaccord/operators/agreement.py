"""Pairwise comparison of verdicts and agreement counts.

Two tools agree on a file when both have a verdict and the verdicts are equal strings;
a missing verdict agrees with nothing, not even another missing one. SQL equality
already behaves so (``null = x`` is not true), so no null-safe comparison is used.
For three tools a file agrees on 0, 1 or 3 pairs, never exactly 2.

Counting needs no second shuffle of the files: every pair's count is a conditional
count in one aggregation, combined map-side to one row per task (or per key group),
and only then unpivoted into one row per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimeaccord.settings import DEFAULT_TOOLS, pair_labels, tool_pairs


def agrees(a: str, b: str) -> Column:
    """True when tools ``a`` and ``b`` both have verdicts and they are equal; else null/false."""
    return F.col(a) == F.col(b)


def agree(verdicts: DataFrame, a: str, b: str, keys: Sequence[str] = ("path",)) -> DataFrame:
    """Files on which ``a`` and ``b`` agree: ``keys, a, b``."""
    return verdicts.where(agrees(a, b)).select(*keys, a, b)


def agreeing_pairs(tools: Sequence[str] = DEFAULT_TOOLS, labels: Sequence[str] | None = None) -> Column:
    """Array of the labels (default ``a-b``) that agree, in pair order; empty, never null."""
    pairs = zip(tool_pairs(tools), labels or pair_labels(tools))
    flags = [F.when(agrees(a, b), F.lit(label)) for (a, b), label in pairs]
    return F.array_compact(F.array(*flags))


def agreement_markers(
    verdicts: DataFrame,
    tools: Sequence[str] = DEFAULT_TOOLS,
    keys: Sequence[str] = (),
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """One row ``pair, n = 1`` per file and agreeing pair (plus ``keys`` if given)."""
    return verdicts.select(
        *keys, F.explode(agreeing_pairs(tools, labels)).alias("pair"), F.lit(1).cast("long").alias("n")
    )


def _unpivot_counts(
    grouped: DataFrame, labels: list[str], keys: Sequence[str], value_cols: list[str], names: list[str]
) -> DataFrame:
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(label).alias("pair"),
                    *[F.col(f"_{name}{i}").alias(name) for name in names],
                )
                for i, label in enumerate(labels)
            ]
        )
    ).alias("_row")
    return grouped.select(*keys, rows).select(*keys, *[F.col(f"_row.{c}") for c in value_cols])


def count_agreements(
    verdicts: DataFrame,
    tools: Sequence[str] = DEFAULT_TOOLS,
    keys: Sequence[str] = (),
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """``keys, pair, n``: files agreeing per pair, one row per pair with ``n > 0``."""
    pairs = tool_pairs(tools)
    labels = list(labels or pair_labels(tools))
    counts = [F.count(F.when(agrees(a, b), F.lit(1))).alias(f"_n{i}") for i, (a, b) in enumerate(pairs)]
    grouped = verdicts.groupBy(*keys).agg(*counts)
    out = _unpivot_counts(grouped, labels, keys, ["pair", "n"], ["n"])
    return out.where(F.col("n") > 0)


def agreement_rates(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``pair, both_n, agree_n, rate`` for every pair with at least one file judged by both."""
    pairs = tool_pairs(tools)
    labels = [f"{a}-{b}" for a, b in pairs]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(F.count(F.when(both, F.lit(1))).alias(f"_both_n{i}"))
        aggs.append(F.count(F.when(agrees(a, b), F.lit(1))).alias(f"_agree_n{i}"))
    grouped = verdicts.agg(*aggs)
    out = _unpivot_counts(grouped, labels, (), ["pair", "both_n", "agree_n"], ["both_n", "agree_n"])
    return out.where(F.col("both_n") > 0).withColumn(
        "rate", F.col("agree_n").cast("double") / F.col("both_n").cast("double")
    )


def count_by_key(rows: DataFrame, key: str = "key") -> DataFrame:
    """``key, n``: rows per distinct key, as a 64-bit count."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def sorted_report(counts: DataFrame, key: str = "key") -> DataFrame:
    """Counts in ascending order of key bytes (the empty key first, ``Z`` before ``a``)."""
    return counts.orderBy(F.col(key).asc())


def pair_verdict_rows(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``path, pair, result_a, result_b``: one row per file and pair judged by both tools."""
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f"{a}-{b}").alias("pair"),
                    F.col(a).alias("result_a"),
                    F.col(b).alias("result_b"),
                )
                for a, b in tool_pairs(tools)
            ]
        )
    ).alias("_row")
    exploded = verdicts.select("path", rows).select("path", "_row.*")
    return exploded.where(F.col("result_a").isNotNull() & F.col("result_b").isNotNull())
