"""Jobs about the holdings themselves: which formats they have, and whether their content is sound.

Each job writes its findings per file to a new folder, for people to follow up, and returns
the summary per collection. The tables it has written are read back for the summary, so the
raw lines are parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mimeaccord.functions.lines import has_property
from mimeaccord.functions.mime import lower_ascii
from mimeaccord.functions.order import ORDER_COLUMNS, stamped
from mimeaccord.operators.context import run_collections, run_containers, sized_lookup
from mimeaccord.operators.records import filter_property, parse_records
from mimeaccord.operators.similarity import similar_sets
from mimeaccord.operators.verdicts import latest_result, unstamp
from mimeaccord.settings import DEFAULT_TOOLS, MIME, tool_pairs
from mimeaccord.sources.tables import containers, ident_lines, ident_runs
from mimeaccord.workspace import new_work_dir

SIZE_TOOL, SIZE = "unixfile", "size"
CHECKSUM = "md5"


def _with_collection(files: DataFrame, runs: DataFrame, archives: DataFrame) -> DataFrame:
    """``files`` with the ``collection`` of their ``run_id``; null where a run or archive has no row."""
    lookup, _ = sized_lookup(run_collections(runs, archives).select("run_id", "collection"))
    return files.join(lookup, "run_id", "left")


def typed_files(lines: DataFrame) -> DataFrame:
    """``path, run_id, mime, size`` and each tool's verdict, for every path with a verdict.

    ``mime`` is the type that an agreeing pair of tools shares, null if no pair agrees;
    ``run_id`` is the run of the path's last verdict record; ``size`` is the last usable size
    that was reported, null if there is none.
    """
    relevant = lines.where(has_property(F.col("line"), MIME) | has_property(F.col("line"), SIZE))
    records = parse_records(relevant, keep=ORDER_COLUMNS)
    compared = (F.col("property") == MIME) & F.col("tool").isin(*DEFAULT_TOOLS)
    sized = (F.col("property") == SIZE) & (F.col("tool") == SIZE_TOOL) & F.col("result").rlike(r"\A[0-9]{1,18}\z")
    grouped = records.where(compared | sized).groupBy("path").agg(
        *[F.max(F.when(compared & (F.col("tool") == t), stamped(F.col("result")))).alias(t) for t in DEFAULT_TOOLS],
        F.max(F.when(compared, stamped(F.col("run_id")))).alias("run_id"),
        F.max(F.when(sized, stamped(F.col("result")))).alias("size"),
    )
    files = unstamp(grouped.where(F.col("run_id").isNotNull()), (*DEFAULT_TOOLS, "run_id", "size"))
    shared = F.coalesce(*[F.when(F.col(a) == F.col(b), F.col(a)) for a, b in tool_pairs(DEFAULT_TOOLS)])
    return files.withColumns({"mime": shared, "size": F.col("size").cast("long")})


def write_format_profile(lines: DataFrame, runs: DataFrame, archives: DataFrame, output: str) -> DataFrame:
    """Write every file with its type to ``output`` and return the profile of each collection.

    ``output/decided=true`` holds the files with an agreed ``mime``, ``output/decided=false`` those to
    review, both with the verdict of each tool. The profile has ``collection, mime, files,
    sized_files, bytes``; undecided files have a null ``mime``.
    """
    files = _with_collection(typed_files(lines), runs, archives)
    columns = ["path", "collection", "mime", "size", *DEFAULT_TOOLS]
    files.select(*columns, F.col("mime").isNotNull().alias("decided")).write.partitionBy("decided").parquet(output)
    written = lines.sparkSession.read.schema(files.select(*columns).schema).parquet(output)
    size = F.sum(F.col("size").cast("decimal(28,0)"))
    return written.groupBy("collection", "mime").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("size").alias("sized_files"),
        F.coalesce(size, F.lit(0)).cast("decimal(38,0)").alias("bytes"),
    )


def reported_checksums(lines: DataFrame) -> DataFrame:
    """``path, checksum, last``: every distinct checksum of a path, and when it was last reported."""
    records = filter_property(parse_records(lines, keep=ORDER_COLUMNS, property_hint=CHECKSUM), CHECKSUM)
    return records.groupBy("path", lower_ascii(F.col("result")).alias("checksum")).agg(F.max(F.struct(*ORDER_COLUMNS)).alias("last"))


def write_checksum_audit(lines: DataFrame, runs: DataFrame, archives: DataFrame, output: str) -> DataFrame:
    """Write the findings on checksums to ``output`` and return a summary of each collection.

    ``output/copies`` lists the paths whose checksum other paths share, in any collection
    (``checksum, path, collection``); ``output/changed`` lists the paths with several checksums, one
    row for each (``path, checksum, received_at``). The summary has ``collection, files, contents,
    extra_copies, changed``.
    """
    spark = lines.sparkSession
    reported_checksums(lines).write.parquet(f"{output}/reported")
    reported = spark.read.parquet(f"{output}/reported")
    current = reported.groupBy("path").agg(F.max(F.struct("last", "checksum")).alias("_c"), (F.count(F.lit(1)) > 1).alias("changed"))
    files = current.select("path", F.col("_c.checksum").alias("checksum"), F.col("_c.last.run_id").alias("run_id"), "changed")
    _with_collection(files, runs, archives).select("path", "checksum", "collection", "changed").write.parquet(f"{output}/files")
    files = spark.read.parquet(f"{output}/files")

    # Counted per content first, so a collection with most of the files is spread over many tasks.
    contents = files.groupBy("collection", "checksum").agg(F.count(F.lit(1)).alias("n"), F.count_if("changed").alias("changed"))
    contents.write.parquet(f"{output}/contents")
    contents = spark.read.parquet(f"{output}/contents")

    shared, _ = sized_lookup(contents.groupBy("checksum").agg(F.sum("n").alias("n")).where("n > 1").select("checksum"))
    files.join(shared, "checksum", "left_semi").select("checksum", "path", "collection").write.parquet(f"{output}/copies")
    changed, _ = sized_lookup(files.where("changed").select("path"))
    history = reported.join(changed, "path", "left_semi").select("path", "checksum", F.col("last.received_at").alias("received_at"))
    history.write.parquet(f"{output}/changed")

    totals = contents.groupBy("collection").agg(F.sum("n").alias("files"), F.count(F.lit(1)).alias("contents"), F.sum("changed").alias("changed"))
    return totals.select("collection", "files", "contents", (F.col("files") - F.col("contents")).alias("extra_copies"), "changed")


def format_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """``collection, mime, files, sized_files, bytes``; the files themselves go to a new work folder."""
    tables = (ident_lines(spark, folder), ident_runs(spark, folder), containers(spark, folder))
    return write_format_profile(*tables, new_work_dir(spark, "format-profile"))


def checksum_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """``collection, files, contents, extra_copies, changed``; the paths concerned go to a new work folder."""
    tables = (ident_lines(spark, folder), ident_runs(spark, folder), containers(spark, folder))
    return write_checksum_audit(*tables, new_work_dir(spark, "checksum-audit"))


def write_consolidated(lines: DataFrame, output: str) -> DataFrame:
    """Write one value per file and property to ``output/consolidated`` and return that table.

    ``path, property, value, tools, results, support``: ``value`` is the result that most tools share, null where
    several results have as many tools. ``output/review`` has every tool's result
    (``path, property, tool, result``) where tools differ.
    """
    spark = lines.sparkSession
    statements = latest_result(parse_records(lines, keep=ORDER_COLUMNS), ("path", "tool", "property"))
    # A tool has one statement left for a property, so a group is as large as the number of tools.
    grouped = statements.groupBy("path", "property").agg(F.collect_list(F.struct("tool", "result")).alias("stated"))
    results = F.array_distinct(F.transform("stated", lambda s: s["result"]))
    votes = F.transform(results, lambda r: F.struct(F.size(F.filter("stated", lambda s: s["result"] == r)).alias("n"), r.alias("result")))
    counted = grouped.withColumn("_votes", votes).withColumn("support", F.array_max(F.transform("_votes", lambda v: v["n"])).cast("long"))
    leading = F.filter("_votes", lambda v: v["n"] == F.col("support"))
    table = counted.select(
        "path",
        "property",
        F.when(F.size(leading) == 1, leading[0]["result"]).alias("value"),
        F.size("stated").cast("long").alias("tools"),
        F.size("_votes").cast("long").alias("results"),
        "support",
        F.when(F.size("_votes") > 1, F.col("stated")).alias("stated"),
    )
    schema = table.schema
    table.write.parquet(f"{output}/consolidated")
    written = spark.read.schema(schema).parquet(f"{output}/consolidated")
    review = written.where("results > 1").select("path", "property", F.explode("stated").alias("_s"))
    review.select("path", "property", "_s.tool", "_s.result").write.parquet(f"{output}/review")
    return written.drop("stated")


def archive_contents(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """``container_id, checksum``: the distinct current checksums of each archive's files."""
    records = filter_property(parse_records(lines, keep=ORDER_COLUMNS, property_hint=CHECKSUM), CHECKSUM)
    lookup, _ = sized_lookup(run_containers(runs))
    files = records.join(lookup, "run_id").groupBy("container_id", "path").agg(F.max(stamped(lower_ascii(F.col("result")))).alias("_last"))
    return files.select("container_id", F.col("_last.value").alias("checksum")).distinct()


def metadata_consolidation_job(spark: SparkSession, folder: str) -> DataFrame:
    """``path, property, value, tools, results, support``; conflicts go to a new work folder, for review."""
    return write_consolidated(ident_lines(spark, folder), new_work_dir(spark, "consolidated"))


def similar_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``container_a, container_b, contents_a, contents_b, shared, similarity``: archives with mostly the same content."""
    found = similar_sets(archive_contents(ident_lines(spark, folder), ident_runs(spark, folder)), "container_id", "checksum")
    return found.toDF("container_a", "container_b", "contents_a", "contents_b", "shared", "similarity")
