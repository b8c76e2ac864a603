"""Summaries of the verdict table: what tools answer, where they agree or differ.

Each operator takes the verdict table (one row per path, one column per tool) or the
per-tool verdicts and aggregates it once. Aggregations are keyed by small sets
(pairs, tools, results), so Spark combines them map-side and the shuffle carries one
row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mimeaccord.functions.mime import lower_ascii, normalise_mime
from mimeaccord.functions.order import ORDER_COLUMNS, stamped
from mimeaccord.operators.agreement import agreeing_pairs, agrees, pair_verdict_rows
from mimeaccord.settings import DEFAULT_TOOLS, tool_pairs


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def verdict_combinations(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """Files per combination of verdicts; a missing verdict is a value of its own."""
    return _count(verdicts, *tools)


def file_agreement_labels(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``path, pairs``: the agreeing pair labels of each file, in pair order."""
    return verdicts.select("path", agreeing_pairs(tools).alias("pairs"))


def marker_count_histogram(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``agreeing_pairs, n``: files by how many pairs agree on them."""
    k = F.size(agreeing_pairs(tools)).cast("int").alias("agreeing_pairs")
    return _count(verdicts.select(k), "agreeing_pairs")


def files_missing_verdict(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``path, missing``: files lacking a verdict from some tool, naming those tools in order."""
    missing = F.array_compact(F.array(*[F.when(F.col(t).isNull(), F.lit(t)) for t in tools]))
    return verdicts.select("path", missing.alias("missing")).where(F.size("missing") > 0)


def disagreeing_files(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """Files judged by at least two tools on which no pair agrees."""
    answered = sum((F.col(t).isNotNull().cast("int") for t in tools), F.lit(0))
    return verdicts.where((answered >= 2) & (F.size(agreeing_pairs(tools)) == 0)).select("path", *tools)


def tool_coverage(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``tool, with_verdict, without_verdict``: exactly one row per tool."""
    aggs = [F.count(F.lit(1)).alias("_files")] + [F.count(F.col(t)).alias(f"_with{i}") for i, t in enumerate(tools)]
    totals = verdicts.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("tool"),
                    F.col(f"_with{i}").alias("with_verdict"),
                    (F.col("_files") - F.col(f"_with{i}")).alias("without_verdict"),
                )
                for i, t in enumerate(tools)
            ]
        )
    ).alias("_row")
    return totals.select(rows).select("_row.*")


def tool_result_distribution(latest: DataFrame) -> DataFrame:
    """``tool, result, n``: files per verdict of each tool (input: per-tool verdicts)."""
    return _count(latest, "tool", "result")


def top_results(distribution: DataFrame, k: int = 5) -> DataFrame:
    """``tool, rank, result, n``: each tool's ``k`` most frequent verdicts.

    Ties in ``n`` go to the smaller result in byte order. Spark applies the rank limit
    per group before the shuffle as well, so only ``k`` rows per tool and task move.
    """
    w = Window.partitionBy("tool").orderBy(F.col("n").desc(), F.col("result").asc())
    ranked = distribution.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("tool", F.col("rank").cast("int"), "result", "n")


def agreement_by_result(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``pair, result, n``: agreeing files per pair and common verdict."""
    rows = F.explode(
        F.array_compact(
            F.array(
                *[
                    F.when(agrees(a, b), F.struct(F.lit(f"{a}-{b}").alias("pair"), F.col(a).alias("result")))
                    for a, b in tool_pairs(tools)
                ]
            )
        )
    ).alias("_row")
    return _count(verdicts.select(rows).select("_row.*"), "pair", "result")


def disagreement_matrix(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``pair, result_a, result_b, n``: files per pair of differing verdicts."""
    rows = pair_verdict_rows(verdicts, tools)
    return _count(rows.where(F.col("result_a") != F.col("result_b")), "pair", "result_a", "result_b")


def near_agreements(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``pair, n``: files whose verdicts differ only in case, outer spaces or MIME parameters."""
    rows = pair_verdict_rows(verdicts, tools)
    near = (F.col("result_a") != F.col("result_b")) & (
        normalise_mime(F.col("result_a")) == normalise_mime(F.col("result_b"))
    )
    return _count(rows.where(near), "pair")


def conflicting_results(records: DataFrame, order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """``path, tool, n_distinct, results, latest``: tools that gave a file several results.

    The distinct results of a (path, tool) are collected as a set, which is combined
    map-side, so its size is bounded by the number of different results, not of records.
    """
    grouped = records.groupBy("path", "tool").agg(
        F.collect_set("result").alias("_results"),
        F.max(stamped(F.col("result"), order)).alias("_last"),
    )
    return grouped.where(F.size("_results") >= 2).select(
        "path",
        "tool",
        F.size("_results").cast("long").alias("n_distinct"),
        F.sort_array("_results").alias("results"),
        F.col("_last.value").alias("latest"),
    )


def puid_mime_consistency(records: DataFrame, order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """``puid, mime, n, puid_files, share``: how one tool's format ids map to its MIME verdicts.

    ``records`` are that tool's ``puid`` and ``mime`` records. Per path, the last record of
    each property is kept in one stamped aggregation; for paths with both, n counts paths
    per (puid, mime), ``puid_files`` is the id's total and ``share`` the fraction with that
    MIME verdict. An id whose paths get several MIME verdicts is ambiguous.
    """
    last = records.groupBy("path").agg(
        *[F.max(F.when(F.col("property") == p, stamped(F.col("result"), order))).alias(p) for p in ("puid", "mime")]
    )
    both = last.select(F.col("puid.value").alias("puid"), F.col("mime.value").alias("mime")).where(
        F.col("puid").isNotNull() & F.col("mime").isNotNull()
    )
    pairs = _count(both, "puid", "mime")
    totals = pairs.groupBy("puid").agg(F.sum("n").alias("puid_files"))
    return pairs.join(totals, "puid").withColumn(
        "share", F.col("n").cast("double") / F.col("puid_files").cast("double")
    )


def disagreement_hotspots(verdicts: DataFrame, group: str, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``group, judged_files, disagreeing_files, share`` for files judged by two or more tools."""
    answered = sum((F.col(t).isNotNull().cast("int") for t in tools), F.lit(0))
    judged = verdicts.where(answered >= 2)
    return judged.groupBy(group).agg(
        F.count(F.lit(1)).alias("judged_files"),
        F.count(F.when(F.size(agreeing_pairs(tools)) == 0, F.lit(1))).alias("disagreeing_files"),
    ).withColumn("share", F.col("disagreeing_files").cast("double") / F.col("judged_files").cast("double"))


def dissent_by_result(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``tool, mime, files, confirmed, dissented, missing`` per tool and result that the other two of three share."""
    rows = []
    for own in tools:
        a, b = (t for t in tools if t != own)
        rows.append(F.when(agrees(a, b), F.struct(F.lit(own).alias("tool"), F.col(a).alias("mime"), F.col(own).alias("own"))))
    shared = verdicts.select(F.explode(F.array_compact(F.array(*rows))).alias("_r")).select("_r.*")
    return shared.groupBy("tool", "mime").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("own") == F.col("mime"), 1)).alias("confirmed"),
        F.count(F.when(F.col("own") != F.col("mime"), 1)).alias("dissented"),
        F.count(F.when(F.col("own").isNull(), 1)).alias("missing"),
    )


def file_extension(path: str) -> Column:
    """What follows the last dot of the file's name, with A-Z in lower case; null if there is none."""
    name = F.substring_index(path, "/", -1)
    extension = lower_ascii(F.substring_index(name, ".", -1))
    return F.when((F.instr(name, ".") > 0) & (extension != ""), extension)


def extension_mismatches(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``path, extension, mime, usual_mime``: files whose agreed type is not the most frequent of their extension.

    Types are compared without parameters and case. Files without an extension, or without
    an agreeing pair, are left out; of equally frequent types the first in byte order counts.
    """
    shared = F.coalesce(*[F.when(agrees(a, b), F.col(a)) for a, b in tool_pairs(tools)])
    typed = verdicts.select("path", file_extension("path").alias("extension"), normalise_mime(shared).alias("mime"))
    typed = typed.where(F.col("mime").isNotNull() & F.col("extension").isNotNull())
    counts = typed.groupBy("extension", "mime").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("extension").agg(F.min(F.struct(-F.col("n"), F.col("mime").alias("mime"))).getField("mime").alias("usual_mime"))
    return typed.join(usual, "extension").where(F.col("mime") != F.col("usual_mime")).select("path", "extension", "mime", "usual_mime")
