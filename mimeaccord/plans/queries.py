"""Batch queries over a folder of identification tables.

Every function takes a Spark session and the folder holding ``ident_lines.parquet``
(and, where needed, ``ident_runs``, ``containers`` and ``tool_registry``) and returns
a lazy DataFrame. Records, verdicts and agreement follow one definition throughout:

* a line is prepared (leading U+FEFF, trailing CR and trailing tabs dropped) and is a
  record when it splits on tabs into exactly four fields ``path, tool, property, result``;
* the verdict of a tool for a path is the result of its last ``mime`` record in input
  order ``(received_at, run_id, file_name, line_no)``;
* two tools agree on a path when both have verdicts and the verdicts are equal strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mimeaccord.functions.mime import normalise_mime
from mimeaccord.functions.order import ORDER_COLUMNS, stamped
from mimeaccord.operators import agreement as agreement_ops
from mimeaccord.operators import delivery, disagreement, error_rates, estimates, history, profiles, reliability
from mimeaccord.operators.context import run_archive_attribute, run_collections, run_containers, sized_lookup
from mimeaccord.operators.records import compared_records, extract_key as extract_key_op
from mimeaccord.operators.records import filter_property as filter_property_op
from mimeaccord.operators.records import filter_tools as filter_tools_op
from mimeaccord.operators.records import parse_records as parse_records_op
from mimeaccord.operators.verdicts import latest_result as latest_result_op
from mimeaccord.operators.verdicts import merge_stamped, pivot_verdicts as pivot_verdicts_op
from mimeaccord.operators.verdicts import numbered_tools, stamped_verdicts, unstamp
from mimeaccord.settings import DEFAULT_TOOLS, MIME, pair_labels
from mimeaccord.sources.tables import containers, ident_lines, ident_runs, tool_registry
from mimeaccord.workspace import new_work_dir, stored

LINE_KEY = ("run_id", "file_name", "line_no")
# Moment of the published verdict snapshot.
AS_OF = datetime(2024, 9, 1, tzinfo=timezone.utc)
# Tools compared by the extended agreement report, in label order.
EXTENDED_TOOLS = ("droid", "unixfile", "tika", "ffident")
# Tools and property of the format-registry id comparison.
PUID_TOOLS = ("droid", "fido")
PUID = "puid"


def _records(spark: SparkSession, folder: str, keep: Sequence[str] = LINE_KEY) -> DataFrame:
    return parse_records_op(ident_lines(spark, folder), keep=keep)


def _compared(
    spark: SparkSession, folder: str, tools: Sequence[str] = DEFAULT_TOOLS, prop: str = MIME
) -> DataFrame:
    return compared_records(ident_lines(spark, folder), tools, prop, keep=ORDER_COLUMNS)


def _verdicts(
    spark: SparkSession, folder: str, tools: Sequence[str] = DEFAULT_TOOLS, prop: str = MIME
) -> DataFrame:
    return pivot_verdicts_op(_compared(spark, folder, tools, prop), tools)


# ---------------------------------------------------------------- records


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record line with its position: ``run_id, file_name, line_no, path, tool, property, result``."""
    return _records(spark, folder)


def filter_property(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose property is exactly ``mime``."""
    return filter_property_op(_records(spark, folder), MIME)


def filter_tools(spark: SparkSession, folder: str) -> DataFrame:
    """Records of droid, unixfile and tika, any property."""
    return filter_tools_op(_records(spark, folder), DEFAULT_TOOLS)


def extract_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's first field as ``key`` with ``n = 1``, copies included."""
    return extract_key_op(ident_lines(spark, folder), keep=LINE_KEY)


def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """``key, n``: lines per first field."""
    return agreement_ops.count_by_key(extract_key_op(ident_lines(spark, folder), keep=()))


def sorted_report(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`count_by_key` in ascending byte order of key."""
    return agreement_ops.sorted_report(count_by_key(spark, folder))


# ---------------------------------------------------------------- verdicts


def latest_result(spark: SparkSession, folder: str) -> DataFrame:
    """``path, tool, result``: the verdict of each compared tool per path."""
    return latest_result_op(_compared(spark, folder))


def pivot_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """``path, droid, unixfile, tika``: one row per path, null where a tool has no verdict."""
    return _verdicts(spark, folder)


def latest_statements(spark: SparkSession, folder: str) -> DataFrame:
    """``path, tool, property, result, received_at``: last value of every statement."""
    records = _records(spark, folder, keep=ORDER_COLUMNS)
    return latest_result_op(records, ("path", "tool", "property"), with_order=("received_at",))


def verdicts_as_of(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The verdict table from output received strictly before ``as_of``."""
    lines = ident_lines(spark, folder).where(F.col("received_at") < F.lit(as_of))
    return pivot_verdicts_op(compared_records(lines, keep=ORDER_COLUMNS))


def verdicts_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict table with the container and collection of each path's last run."""
    records = _compared(spark, folder)
    grouped = records.groupBy("path").agg(
        *[F.max(F.when(F.col("tool") == t, stamped(F.col("result")))).alias(t) for t in DEFAULT_TOOLS],
        F.max(stamped(F.col("run_id"))).alias("_last"),
    )
    verdicts = unstamp(grouped.withColumn("last_run", F.col("_last.value")).drop("_last"))
    lookup = run_collections(ident_runs(spark, folder), containers(spark, folder)).withColumnRenamed(
        "run_id", "last_run"
    )
    lookup, _ = sized_lookup(lookup)
    return verdicts.join(lookup, "last_run", "left").select("path", *DEFAULT_TOOLS, "container_id", "collection")


# ---------------------------------------------------------------- agreement


def agreement_counts(
    spark: SparkSession, folder: str, tools: Sequence[str] = DEFAULT_TOOLS, prop: str = MIME
) -> DataFrame:
    """``pair, n``: files on which both tools of a pair report the same result."""
    records, names = numbered_tools(_compared(spark, folder, tools, prop), tools)
    return agreement_ops.count_agreements(pivot_verdicts_op(records, names), names, labels=pair_labels(tools))


def agree_droid_unixfile(spark: SparkSession, folder: str) -> DataFrame:
    """``path, droid, unixfile``: files on which droid and unixfile give the same verdict."""
    return agreement_ops.agree(_verdicts(spark, folder), "droid", "unixfile")


def agree_droid_tika(spark: SparkSession, folder: str) -> DataFrame:
    """``path, droid, tika``: files on which droid and tika give the same verdict."""
    return agreement_ops.agree(_verdicts(spark, folder), "droid", "tika")


def agree_unixfile_tika(spark: SparkSession, folder: str) -> DataFrame:
    """``path, unixfile, tika``: files on which unixfile and tika give the same verdict."""
    return agreement_ops.agree(_verdicts(spark, folder), "unixfile", "tika")


def agreement_markers(spark: SparkSession, folder: str) -> DataFrame:
    """``pair, n = 1`` per agreeing file and pair; paths are not carried."""
    return agreement_ops.agreement_markers(_verdicts(spark, folder))


def pairwise_agreement_any_tools(
    spark: SparkSession, folder: str, tools: Sequence[str] = EXTENDED_TOOLS, prop: str = MIME
) -> DataFrame:
    """Agreement counts for every pair of an ordered tool list on one property."""
    return agreement_counts(spark, folder, tools, prop)


def puid_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Files on which droid and fido report the same format registry id."""
    return agreement_counts(spark, folder, PUID_TOOLS, PUID)


def agreement_rate_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """``pair, both_n, agree_n, rate``."""
    return agreement_ops.agreement_rates(_verdicts(spark, folder))


def _counts_by_run_attribute(records: DataFrame, lookup: DataFrame, attr: str) -> DataFrame:
    """Agreement counts per value of a run attribute (container, collection).

    A lookup small enough to broadcast is joined to the records before the one grouping
    by ``(attr, path)``. A larger one is joined after the records are reduced to one
    stamped verdict row per (run, path), and the stamps are merged per ``(attr, path)``.
    """
    lookup, small = sized_lookup(lookup)
    if small:
        keyed = records.join(lookup, "run_id", "left")
        verdicts = pivot_verdicts_op(keyed, DEFAULT_TOOLS, keys=(attr, "path"))
    else:
        per_run = stamped_verdicts(records, DEFAULT_TOOLS, keys=("run_id", "path"))
        keyed = per_run.join(lookup, "run_id", "left")
        verdicts = unstamp(merge_stamped(keyed, DEFAULT_TOOLS, keys=(attr, "path")))
    return agreement_ops.count_agreements(verdicts, DEFAULT_TOOLS, keys=(attr,))


def agreement_counts_by_container(spark: SparkSession, folder: str) -> DataFrame:
    """``container_id, pair, n``; verdicts are formed per (container, path)."""
    lookup = run_containers(ident_runs(spark, folder))
    return _counts_by_run_attribute(_compared(spark, folder), lookup, "container_id")


def agreement_counts_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """``collection, pair, n``; verdicts are formed per (collection, path)."""
    lookup = run_collections(ident_runs(spark, folder), containers(spark, folder)).select("run_id", "collection")
    return _counts_by_run_attribute(_compared(spark, folder), lookup, "collection")


def agreement_counts_by_format(spark: SparkSession, folder: str) -> DataFrame:
    """``container_format, pair, n``: agreement per archive format (zip, tar, warc.gz, ...).

    Verdicts are formed per (format, path); a run or archive without a row falls in the
    null format.
    """
    lookup = run_archive_attribute(ident_runs(spark, folder), containers(spark, folder), "container_format")
    return _counts_by_run_attribute(_compared(spark, folder), lookup.select("run_id", "container_format"), "container_format")


def agreement_counts_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """``run_id, pair, n``; each run's verdicts come from its own output only."""
    verdicts = pivot_verdicts_op(_compared(spark, folder), DEFAULT_TOOLS, keys=("run_id", "path"))
    return agreement_ops.count_agreements(verdicts, DEFAULT_TOOLS, keys=("run_id",))


def agreement_counts_by_tool_versions(spark: SparkSession, folder: str) -> DataFrame:
    """``tool_versions, pair, n``: per-run agreement summed over runs with the same tool versions."""
    per_run = agreement_counts_by_run(spark, folder)
    versions = ident_runs(spark, folder).select("run_id", "tool_versions")
    return (
        per_run.join(versions, "run_id", "left")
        .groupBy("tool_versions", "pair")
        .agg(F.sum("n").cast("long").alias("n"))
    )


# ---------------------------------------------------------------- profiles


def agreement_by_result(spark: SparkSession, folder: str) -> DataFrame:
    """``pair, result, n``: agreeing files per pair and common verdict."""
    return profiles.agreement_by_result(_verdicts(spark, folder))


def disagreement_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """``pair, result_a, result_b, n``: files per pair of differing verdicts, first tool first."""
    return profiles.disagreement_matrix(_verdicts(spark, folder))


def verdict_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """``droid, unixfile, tika, n``: files per verdict triple, a missing verdict counting as a value."""
    return profiles.verdict_combinations(_verdicts(spark, folder))


def file_agreement_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``path, pairs``: the agreeing pair labels of every file, in pair order (empty if none)."""
    return profiles.file_agreement_labels(_verdicts(spark, folder))


def tool_result_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """``tool, result, n``: files per verdict of each compared tool."""
    return profiles.tool_result_distribution(latest_result_op(_compared(spark, folder)))


def top_results_per_tool(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """``tool, rank, result, n``: each tool's ``k`` most frequent verdicts (ties by result bytes)."""
    return profiles.top_results(tool_result_distribution(spark, folder), k)


def tool_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """``tool, with_verdict, without_verdict``: one row per compared tool."""
    return profiles.tool_coverage(_verdicts(spark, folder))


def files_missing_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """``path, missing``: files lacking a verdict from some compared tool, naming those tools."""
    return profiles.files_missing_verdict(_verdicts(spark, folder))


def marker_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """``agreeing_pairs, n``: files by the number of agreeing pairs (0, 1 or 3)."""
    return profiles.marker_count_histogram(_verdicts(spark, folder))


def disagreeing_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, droid, unixfile, tika``: files judged by two or more tools with no agreeing pair."""
    return profiles.disagreeing_files(_verdicts(spark, folder))


def near_agreements(spark: SparkSession, folder: str) -> DataFrame:
    """``pair, n``: files whose verdicts differ only in case, outer spaces or MIME parameters."""
    return profiles.near_agreements(_verdicts(spark, folder))


def puid_mime_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """``puid, mime, n, puid_files, share``: droid's MIME verdicts per format registry id."""
    records = filter_tools_op(_records(spark, folder, keep=ORDER_COLUMNS), ("droid",))
    return profiles.puid_mime_consistency(records.where(F.col("property").isin(PUID, MIME)))


def collection_disagreement_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """``collection, judged_files, disagreeing_files, share``, by each file's last collection."""
    return profiles.disagreement_hotspots(verdicts_enriched(spark, folder), "collection")


def conflicting_results(spark: SparkSession, folder: str) -> DataFrame:
    """``path, tool, n_distinct, results, latest``: tools that gave a file several MIME results."""
    return profiles.conflicting_results(_compared(spark, folder))


# ---------------------------------------------------------------- deliveries


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """``run_id, file_name, distinct_lines, rows, extra_rows``: output files loaded more than once."""
    return delivery.duplicate_deliveries(ident_lines(spark, folder))


def run_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """``run_id, files, lines, rows, first_received, last_received, late_files`` per run with output."""
    return delivery.run_delivery_summary(ident_lines(spark, folder), ident_runs(spark, folder))


def unregistered_runs(spark: SparkSession, folder: str) -> DataFrame:
    """``run_id, rows, files``: runs that delivered output but have no registration."""
    return delivery.unregistered_runs(ident_lines(spark, folder), ident_runs(spark, folder))


def container_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """``container_id, declared_members, identified_files, gap`` for every registered archive."""
    records = _records(spark, folder, keep=("run_id",))
    return delivery.container_completeness(records, ident_runs(spark, folder), containers(spark, folder))


def property_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """``tool, property, records, paths`` over distinct record lines, names as written."""
    return delivery.statement_inventory(_records(spark, folder))


def unregistered_tools(spark: SparkSession, folder: str) -> DataFrame:
    """``tool, records, paths`` for tool names the registry does not know."""
    return delivery.unregistered_tools(_records(spark, folder), tool_registry(spark, folder))


def rejected_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``fields, n``: distinct non-record lines by their number of fields."""
    return delivery.rejected_field_counts(ident_lines(spark, folder))


# ---------------------------------------------------------------- history


def daily_agreement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``day, pair, n``: agreement counts as of the end of every day from first to last arrival."""
    return history.daily_agreement_counts(_compared(spark, folder), arrivals=ident_lines(spark, folder))


def agreement_drift_by_tool_version(spark: SparkSession, folder: str) -> DataFrame:
    """Pair agreement before and after re-identification with other tool versions."""
    return history.agreement_drift(_compared(spark, folder), ident_runs(spark, folder))


def verdict_stability_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """``collection, reidentified, changed, share``: how often re-runs changed a verdict."""
    runs = ident_runs(spark, folder).join(
        containers(spark, folder).select("container_id", "collection"), "container_id", "left"
    )
    return history.verdict_stability(_compared(spark, folder), runs, "collection")


def rerun_changes(spark: SparkSession, folder: str) -> DataFrame:
    """``path, tool, run_before, run_after, before, after`` where a later run changed a verdict."""
    return history.rerun_changes(_compared(spark, folder), ident_runs(spark, folder))


def tool_version_mime_shift(spark: SparkSession, folder: str) -> DataFrame:
    """``tool, version_before, version_after, mime_before, mime_after, n``: what a tool upgrade changed."""
    return history.version_shifts(_compared(spark, folder), ident_runs(spark, folder))


def tool_dissent_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """``tool, mime, files, confirmed, dissented, missing``: each tool against the type the others agree on."""
    return profiles.dissent_by_result(_verdicts(spark, folder))


def extension_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """``path, extension, mime, usual_mime``: files whose agreed type is unusual for their extension."""
    return profiles.extension_mismatches(_verdicts(spark, folder))


def delivery_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """``tool, first_received, last_received, records, silent_seconds``: bursts and gaps in each tool's output."""
    return delivery.delivery_sessions(_records(spark, folder, keep=("received_at",)))


# ---------------------------------------------------------------- reliability


def tool_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """``tool, files, error_rate``; each file's most probable type is written to a new work folder."""
    types = [normalise_mime(F.col(t)).alias(t) for t in DEFAULT_TOOLS]
    verdicts = stored(_verdicts(spark, folder).select("path", *types), "normalised-verdicts")
    rates, combinations = error_rates.latent_types(verdicts)
    error_rates.with_types(verdicts, combinations).write.parquet(new_work_dir(spark, "probable-types"))
    return rates


def faulty_run_check(spark: SparkSession, folder: str) -> DataFrame:
    """``run_id, tool, files, failed, expected, deviation``: runs in which a tool confirms less than usual."""
    return reliability.run_deviations(pivot_verdicts_op(_compared(spark, folder), DEFAULT_TOOLS, keys=("run_id", "path")))


def agreement_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """``pair, both_n, agree_n, rate, archives, std_error, low, high``."""
    return reliability.agreement_intervals(verdicts_enriched(spark, folder))


def agreement_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """``pair, first_day, last_day, files, agreeing, rate``: periods between lasting changes of agreement."""
    daily = _compared(spark, folder).withColumn("day", F.to_date("received_at"))
    return reliability.agreement_breaks(pivot_verdicts_op(daily, DEFAULT_TOOLS, keys=("day", "path")))


def folder_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """``folder, own_disputed, disputed, judged``: the deepest folders where disagreement piles up."""
    return disagreement.folder_hotspots(_verdicts(spark, folder))


def disagreement_rules(spark: SparkSession, folder: str) -> DataFrame:
    """``traits, files, disputed, share, lift``: what goes with files on which no two tools agree."""
    formats, _ = sized_lookup(containers(spark, folder).select("container_id", "container_format"))
    return disagreement.disagreement_rules(verdicts_enriched(spark, folder).join(formats, "container_id", "left"))


# ---------------------------------------------------------------- estimates


def approx_distinct_files(spark: SparkSession, folder: str) -> DataFrame:
    """``files``: HyperLogLog++ estimate of the distinct paths with any record."""
    return estimates.approx_distinct_paths(_records(spark, folder, keep=()))


def distinct_files_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """``period, files, returning``, from daily sketches that are stored first and can serve any other span."""
    sketches = stored(estimates.daily_file_sketches(_records(spark, folder, keep=("received_at",))), "daily-file-sketches")
    return estimates.files_by_period(sketches)


def approx_agreement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``pair, n``: agreement counts computed over 64-bit digests of paths and results."""
    return estimates.approx_agreement_counts(_compared(spark, folder))


def sample_agreeing_files(spark: SparkSession, folder: str, per_group: int = 20) -> DataFrame:
    """``pair, status, sample_rank, path, result_a, result_b``: a reproducible review sample."""
    return estimates.sample_files(_verdicts(spark, folder), per_group=per_group)
