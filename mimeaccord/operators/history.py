"""Verdicts over time: day-by-day agreement history and verdict changes between runs.

Neither operator recomputes the whole answer per day or per run. The day history
reduces records to one stamped verdict per (path, day), carries the latest verdict
forward with a running ``max`` per path, and emits only the days on which a path
starts or stops agreeing on a pair. Summing those changes per day and pair and
accumulating them over a calendar gives every day's counts. A window per path holds
at most one row per day with output, however many records the path has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mimeaccord.functions.order import ORDER_COLUMNS
from mimeaccord.operators.verdicts import latest_result, stamped_verdicts
from mimeaccord.settings import DEFAULT_TOOLS, tool_pairs

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def daily_agreement_counts(
    records: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS, arrivals: DataFrame | None = None
) -> DataFrame:
    """``day, pair, n``: agreement counts over all output received up to the end of each day.

    Every date from the first to the last arrival is listed (arrivals are the
    ``received_at`` values of ``arrivals``, by default of ``records``); only ``n > 0``
    is kept.
    """
    pairs = tool_pairs(tools)
    labels = [f"{a}-{b}" for a, b in pairs]
    daily = stamped_verdicts(records.withColumn("day", utc_day(F.col("received_at"))), tools, ("path", "day"))

    by_path = Window.partitionBy("path").orderBy("day")
    so_far = by_path.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = daily.select(
        "path", "day", *[F.max(F.col(t)).over(so_far).getField("value").alias(t) for t in tools]
    )
    status = carried.select(
        "path",
        "day",
        *[F.coalesce((F.col(a) == F.col(b)).cast("int"), F.lit(0)).alias(f"_s{i}") for i, (a, b) in enumerate(pairs)],
    )
    changes = status.select(
        "day",
        *[(F.col(f"_s{i}") - F.lag(f"_s{i}", 1, 0).over(by_path)).alias(f"_d{i}") for i in range(len(pairs))],
    )
    deltas = changes.select(
        "day",
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("pair"), F.col(f"_d{i}").alias("delta")) for i, label in enumerate(labels)])
        ).alias("_c"),
    ).select("day", "_c.pair", "_c.delta").where(F.col("delta") != 0)
    per_day = deltas.groupBy("day", "pair").agg(F.sum("delta").alias("change"))

    arrived = (records if arrivals is None else arrivals).select(utc_day(F.col("received_at")).alias("day"))
    span = arrived.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last")).alias("day"),
        F.array(*[F.lit(label) for label in labels]).alias("_pairs"),
    ).select("day", F.explode("_pairs").alias("pair"))
    by_pair = Window.partitionBy("pair").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = calendar.join(per_day, ["day", "pair"], "left").select(
        "day", "pair", F.sum(F.coalesce(F.col("change"), F.lit(0).cast("long"))).over(by_pair).alias("n")
    )
    return filled.where(F.col("n") > 0).select("day", "pair", F.col("n").cast("long"))


def rerun_changes(records: DataFrame, runs: DataFrame, order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """``path, tool, run_before, run_after, before, after`` where a later run changed a verdict.

    Runs are ordered by ``started_at`` then ``run_id``; unregistered runs are left out.
    """
    per_run = latest_result(records, ("path", "tool", "run_id"), order)
    started = per_run.join(runs.select("run_id", "started_at"), "run_id")
    w = Window.partitionBy("path", "tool").orderBy("started_at", "run_id")
    paired = started.select(
        "path",
        "tool",
        F.lag("run_id").over(w).alias("run_before"),
        F.col("run_id").alias("run_after"),
        F.lag("result").over(w).alias("before"),
        F.col("result").alias("after"),
    )
    return paired.where(F.col("run_before").isNotNull() & (F.col("before") != F.col("after")))


# The name under which runs list a tool's version, where it is not the tool's own.
VERSION_NAMES = {"unixfile": "file"}


def version_shifts(
    records: DataFrame, runs: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS, order: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """``tool, version_before, version_after, mime_before, mime_after, n``: verdicts changed by another version.

    A tool's version in a run is what follows its name in the first fitting entry of
    ``tool_versions``. For each file and tool, runs without one are left out; two
    consecutive runs (by ``started_at``, ``run_id``) with different versions and verdicts are
    a shift. ``n`` counts the files.
    """
    entries = [
        F.struct(F.lit(t).alias("tool"), F.filter("tool_versions", lambda v: F.startswith(v, F.lit(f"{VERSION_NAMES.get(t, t)} "))).alias("found"))
        for t in tools
    ]
    listed = runs.select("run_id", "started_at", F.explode(F.array(*entries)).alias("_v")).select("run_id", "started_at", "_v.tool", F.get("_v.found", 0).alias("_entry"))
    versions = listed.where(F.col("_entry").isNotNull()).select("run_id", "started_at", "tool", F.expr("substr(_entry, instr(_entry, ' ') + 1)").alias("version"))
    per_run = latest_result(records, ("path", "tool", "run_id"), order).join(versions, ["run_id", "tool"])
    w = Window.partitionBy("path", "tool").orderBy("started_at", "run_id")
    paired = per_run.select(
        "path", "tool",
        F.lag("version").over(w).alias("version_before"), F.col("version").alias("version_after"),
        F.lag("result").over(w).alias("mime_before"), F.col("result").alias("mime_after"),
    )
    shifts = paired.where((F.col("version_before") != F.col("version_after")) & (F.col("mime_before") != F.col("mime_after")))
    keys = ["tool", "version_before", "version_after", "mime_before", "mime_after"]
    # A file can shift back and forth, so each is counted once.
    return shifts.groupBy(*keys, "path").agg(F.lit(1)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def agreement_drift(
    records: DataFrame, runs: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS, order: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """How pair agreement changed when a file was identified again with other tool versions.

    Per (path, run) the verdicts come from that run's records only. Runs of a path are
    ordered by ``started_at`` then ``run_id`` (unregistered runs are left out); each two
    consecutive runs whose ``tool_versions`` differ and that both judged the pair give one
    transition. Output ``versions_before, versions_after, pair, kept_agreeing, gained,
    lost, kept_disagreeing``: transitions by agreement before and after.
    """
    pairs = tool_pairs(tools)
    per_run = stamped_verdicts(records, tools, ("path", "run_id"), order)
    per_run = per_run.select("path", "run_id", *[F.col(t).getField("value").alias(t) for t in tools])
    registered = per_run.join(runs.select("run_id", "started_at", "tool_versions"), "run_id")
    w = Window.partitionBy("path").orderBy("started_at", "run_id")
    stepped = registered.select(
        "path",
        F.lag("tool_versions").over(w).alias("versions_before"),
        F.col("tool_versions").alias("versions_after"),
        F.lag("run_id").over(w).alias("_previous_run"),
        *[F.lag(t).over(w).alias(f"_before_{t}") for t in tools],
        *[F.col(t).alias(f"_after_{t}") for t in tools],
    ).where(F.col("_previous_run").isNotNull() & ~F.col("versions_before").eqNullSafe(F.col("versions_after")))
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f"{a}-{b}").alias("pair"),
                    (F.col(f"_before_{a}") == F.col(f"_before_{b}")).alias("before"),
                    (F.col(f"_after_{a}") == F.col(f"_after_{b}")).alias("after"),
                )
                for a, b in pairs
            ]
        )
    ).alias("_p")
    judged = stepped.select("versions_before", "versions_after", rows).select(
        "versions_before", "versions_after", "_p.*"
    ).where(F.col("before").isNotNull() & F.col("after").isNotNull())

    def count_when(condition):
        return F.count(F.when(condition, F.lit(1)))

    return judged.groupBy("versions_before", "versions_after", "pair").agg(
        count_when(F.col("before") & F.col("after")).alias("kept_agreeing"),
        count_when(~F.col("before") & F.col("after")).alias("gained"),
        count_when(F.col("before") & ~F.col("after")).alias("lost"),
        count_when(~F.col("before") & ~F.col("after")).alias("kept_disagreeing"),
    )


def verdict_stability(
    records: DataFrame, runs: DataFrame, group: str, order: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Per value of a run attribute, how often re-identified verdicts changed between runs.

    ``runs`` carries ``run_id, started_at`` and the attribute ``group`` (such as the
    collection). Run verdicts are as in :func:`rerun_changes`; per (group, path, tool),
    the runs with a verdict are ordered by ``started_at`` then ``run_id``. Output
    ``group, reidentified, changed, share``: (path, tool) combinations judged in at least
    two runs, those whose verdict differed between some two consecutive runs, and the
    share of the first that changed.
    """
    per_run = latest_result(records, ("path", "tool", "run_id"), order)
    placed = per_run.join(runs.select("run_id", "started_at", group), "run_id")
    w = Window.partitionBy(group, "path", "tool").orderBy("started_at", "run_id")
    stepped = placed.select(
        group, "path", "tool", (F.lag("result").over(w) != F.col("result")).alias("_changed")
    )
    per_statement = stepped.groupBy(group, "path", "tool").agg(
        F.count(F.lit(1)).alias("_runs"), F.max(F.coalesce("_changed", F.lit(False))).alias("_changed")
    )
    summary = per_statement.where(F.col("_runs") >= 2).groupBy(group).agg(
        F.count(F.lit(1)).alias("reidentified"), F.count(F.when(F.col("_changed"), F.lit(1))).alias("changed")
    )
    return summary.withColumn("share", F.col("changed").cast("double") / F.col("reidentified").cast("double"))
