"""Whether agreement figures can be trusted: failing runs, uncertain rates and lasting changes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mimeaccord.operators.agreement import agrees, pair_verdict_rows
from mimeaccord.operators.context import sized_lookup
from mimeaccord.settings import DEFAULT_TOOLS
from mimeaccord.workspace import stored

# Draws of all archives behind a standard error; its own error is about 1 / sqrt(2 * DRAWS).
DRAWS = 1000
# Standard errors on each side of a rate.
WIDTH = 1.96


def run_deviations(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``run_id, tool, files, failed, expected, deviation``: does a tool fail in a run more often than usual?

    ``verdicts`` are those of each run alone (``run_id, path`` and a column per tool). Of three tools, one
    fails a file if it does not confirm the type that the other two share. ``expected`` is how
    often it fails such types over all runs, and ``deviation`` counts standard deviations.
    """
    cases = []
    for own in tools:
        a, b = (t for t in tools if t != own)
        case = F.struct(F.lit(own).alias("tool"), F.col(a).alias("type"), (~F.col(own).eqNullSafe(F.col(a))).cast("long").alias("failed"))
        cases.append(F.when(agrees(a, b), case))
    rows = verdicts.select("run_id", F.explode(F.array_compact(F.array(*cases))).alias("_c")).select("run_id", "_c.*")
    counts = stored(rows.groupBy("run_id", "tool", "type").agg(F.count(F.lit(1)).alias("files"), F.sum("failed").alias("failed")), "run-cases")
    usual, _ = sized_lookup(counts.groupBy("tool", "type").agg((F.sum("failed") / F.sum("files")).alias("rate")))
    sums = counts.join(usual, ["tool", "type"]).groupBy("run_id", "tool").agg(
        F.sum("files").alias("files"),
        F.sum("failed").alias("failed"),
        F.sum(F.col("files") * F.col("rate")).alias("expected"),
        F.sum(F.col("files") * F.col("rate") * (1 - F.col("rate"))).alias("_variance"),
    )
    deviation = F.when(F.col("_variance") > 0, (F.col("failed") - F.col("expected")) / F.sqrt("_variance"))
    return sums.select("run_id", "tool", "files", "failed", "expected", F.round(deviation, 6).alias("deviation"))


def agreement_intervals(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS, draws: int = DRAWS) -> DataFrame:
    """``pair, both_n, agree_n, rate, archives, std_error, low, high`` for every pair with a file judged by both.

    Files of one archive resemble each other, so the archives are drawn again, not the files: ``draws`` times as
    many archives as there are, each with all its files. Draws are hashes of their numbers, so
    they are the same in every run. ``verdicts`` has ``container_id``; files without one form one archive.
    """
    spark = verdicts.sparkSession
    named = verdicts.withColumn("path", F.col("container_id").cast("string"))
    judged = pair_verdict_rows(named, tools).groupBy("pair", F.col("path").alias("archive"))
    counts = judged.agg(F.count(F.lit(1)).alias("both_n"), F.count_if(F.col("result_a") == F.col("result_b")).alias("agree_n"))
    numbered = F.row_number().over(Window.partitionBy("pair").orderBy("archive")) - 1
    archives = stored(counts.withColumn("at", numbered.cast("long")), "archive-agreement")
    totals = archives.groupBy("pair").agg(F.sum("both_n").alias("both_n"), F.sum("agree_n").alias("agree_n"), F.count(F.lit(1)).alias("archives"))
    sizes = totals.collect()

    table, _ = sized_lookup(archives.select("pair", "at", "both_n", "agree_n"))
    drawn = None
    for row in sizes:
        numbers = spark.range(row["archives"] * draws)
        chosen = F.pmod(F.xxhash64(F.lit(row["pair"]), "id"), F.lit(row["archives"])).alias("at")
        part = numbers.select(F.lit(row["pair"]).alias("pair"), F.floor(F.col("id") / row["archives"]).alias("draw"), chosen)
        drawn = part if drawn is None else drawn.union(part)
    if drawn is None:
        drawn = spark.createDataFrame([], "pair string, draw long, at long")
    rates = drawn.join(table, ["pair", "at"]).groupBy("pair", "draw").agg((F.sum("agree_n") / F.sum("both_n")).alias("rate"))
    errors = rates.groupBy("pair").agg(F.stddev_pop("rate").alias("std_error"))
    rate, margin = F.col("agree_n") / F.col("both_n"), WIDTH * F.col("std_error")
    found = totals.join(errors, "pair").withColumn("rate", rate).withColumn("std_error", F.when(F.col("archives") > 1, F.col("std_error")).otherwise(0.0))
    return found.select("pair", "both_n", "agree_n", "rate", "archives", "std_error", (F.col("rate") - margin).alias("low"), (F.col("rate") + margin).alias("high"))


def _log_likelihood(agreeing: np.ndarray, files: np.ndarray) -> np.ndarray:
    """Of ``agreeing`` among ``files`` at their own rate; a count of 0 adds nothing."""
    others = files - agreeing
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(agreeing > 0, agreeing * np.log(agreeing / files), 0.0) + np.where(others > 0, others * np.log(others / files), 0.0)


def lasting_periods(files: np.ndarray, agreeing: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of the periods into which a series of days is best cut.

    A further period has to raise the likelihood by the logarithm of all files. Of equally good cuts the one with
    fewer periods counts, then the one with earlier breaks.
    """
    days, price = len(files), np.log(files.sum())
    sums = np.concatenate([[0.0], np.cumsum(files)]), np.concatenate([[0.0], np.cumsum(agreeing)])
    score, periods, ends = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    score[days] = price
    for first in range(days - 1, -1, -1):
        # Every place where the period that begins here may end, and the best cut behind it.
        whole = _log_likelihood(sums[1][first + 1 :] - sums[1][first], sums[0][first + 1 :] - sums[0][first])
        reached = whole - price + score[first + 1 :]
        best = np.flatnonzero(reached >= reached.max() - 1e-9 * max(1.0, abs(reached.max())))
        end = first + 1 + int(best[np.argmin(periods[first + 1 :][best])])
        score[first], periods[first], ends[first] = reached[end - first - 1], periods[end] + 1, end
    found, first = [], 0
    while first < days:
        found.append((first, int(ends[first]) - 1))
        first = int(ends[first])
    return found


def agreement_breaks(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``pair, first_day, last_day, files, agreeing, rate``: the periods between lasting changes of a pair's agreement.

    ``verdicts`` are those of each day alone (``day, path`` and a column per tool). Files are counted per pair and
    day first; only these counts, one row for each day, come together to be cut.
    """
    rows = pair_verdict_rows(verdicts.withColumn("path", F.col("day").cast("string")), tools)
    daily = rows.groupBy("pair", F.col("path").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("result_a") == F.col("result_b")).alias("agreeing")
    )

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        out = []
        for first, last in lasting_periods(days["files"].to_numpy(float), days["agreeing"].to_numpy(float)):
            part = days.iloc[first : last + 1]
            files, agreeing = int(part["files"].sum()), int(part["agreeing"].sum())
            out.append((days["pair"][0], days["day"][first], days["day"][last], files, agreeing, agreeing / files))
        return pd.DataFrame(out, columns=["pair", "first_day", "last_day", "files", "agreeing", "rate"])

    return daily.groupBy("pair").applyInPandas(cut, "pair string, first_day date, last_day date, files long, agreeing long, rate double")
