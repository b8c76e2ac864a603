"""Ingestion of raw identification lines into a typed records table and a quarantine.

Every distinct line (rows equal in ``run_id, file_name, line_no`` are copies) goes to
exactly one of two tables: ``records`` (run_id, file_name, line_no, received_at, path,
tool, property, result) or ``quarantine`` (run_id, file_name, line_no, received_at,
line, fields, reason). Both are written in one pass, as partitions ``table=records`` and
``table=quarantine`` of one Parquet folder, each partitioned further by the UTC date of
arrival, so later jobs read only the columns, table and days they need.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mimeaccord.operators.delivery import LINE_KEY
from mimeaccord.operators.history import utc_day
from mimeaccord.operators.records import RECORD_FIELDS, tag_lines

RECORD_COLUMNS = (*LINE_KEY, "received_at", *RECORD_FIELDS)
QUARANTINE_COLUMNS = (*LINE_KEY, "received_at", "line", "fields", "reason")
PARTITIONS = ("table", "received_date")
INGESTED_SCHEMA = (
    "run_id long, file_name string, line_no long, received_at timestamp, path string, tool string, "
    "property string, result string, line string, fields int, reason string, table string, received_date date"
)


def sorted_lines(lines: DataFrame) -> DataFrame:
    """Both tables as one frame with a ``table`` column, ready to be written.

    Each line is tagged once; record columns are null on quarantine rows and the raw
    line, field count and reason are null on record rows.
    """
    tagged = tag_lines(lines, keep=(*LINE_KEY, "received_at"))
    is_record = F.col("reason").isNull()
    return tagged.select(
        *LINE_KEY,
        "received_at",
        *[F.when(is_record, F.get("_fields", i)).alias(name) for i, name in enumerate(RECORD_FIELDS)],
        F.when(~is_record, F.col("line")).alias("line"),
        F.when(~is_record, F.col("fields")).cast("int").alias("fields"),
        "reason",
        F.when(is_record, F.lit("records")).otherwise(F.lit("quarantine")).alias("table"),
        utc_day(F.col("received_at")).alias("received_date"),
    )


def write_ingested(rows: DataFrame, target_dir: str, mode: str = "errorifexists") -> None:
    rows.write.mode(mode).partitionBy(*PARTITIONS).parquet(target_dir)


def arranged_distinct(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Distinct lines, range-partitioned by arrival day and line key.

    Copies share ``received_at``, so deduplicating on (day, run, file, line) is the same
    as on the line key, and one range exchange serves both the deduplication and the
    layout of the written folder: each task holds a contiguous run of days, so a day is
    written as a few files, and a very large day is split over several tasks.
    """
    keys = ["received_date", *LINE_KEY]
    dated = lines.withColumn("received_date", utc_day(F.col("received_at")))
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    parts = int(configured) if configured.isdigit() else spark.sparkContext.defaultParallelism
    return dated.repartitionByRange(parts, *keys).dropDuplicates(keys).drop("received_date")


def ingest_records(spark: SparkSession, lines: DataFrame, target_dir: str) -> str:
    """Deduplicate ``lines`` and write records and quarantine under ``target_dir``."""
    write_ingested(sorted_lines(arranged_distinct(spark, lines)), target_dir)
    return target_dir


def read_ingested(spark: SparkSession, target_dir: str, days: list[date]) -> DataFrame | None:
    """What has been written under ``target_dir`` for these arrival days, or None if there is nothing.

    Only the folders of these days are listed, however many others the tables have.
    """
    if not days:
        return None
    names = ",".join(sorted(day.isoformat() for day in days))
    try:
        reader = spark.read.schema(INGESTED_SCHEMA).option("basePath", target_dir)
        return reader.parquet(f"{target_dir}/table=*/received_date={{{names}}}")
    except AnalysisException:
        return None


def _read_table(spark: SparkSession, target_dir: str, table: str, columns: tuple[str, ...]) -> DataFrame:
    # The schema is given, so a table without any row can be read too.
    return spark.read.schema(INGESTED_SCHEMA).parquet(target_dir).where(F.col("table") == table).select(*columns)


def read_records(spark: SparkSession, target_dir: str) -> DataFrame:
    """The records table: ``run_id, file_name, line_no, received_at, path, tool, property, result``."""
    return _read_table(spark, target_dir, "records", RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, target_dir: str) -> DataFrame:
    """The quarantine: ``run_id, file_name, line_no, received_at, line, fields, reason``."""
    return _read_table(spark, target_dir, "quarantine", QUARANTINE_COLUMNS)
