"""Queries that go through files written by this package and read them back.

Each writes into a new folder under the session's checkpoint folder, so repeated
calls never collide, and returns a lazy DataFrame over what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mimeaccord.operators.agreement import count_agreements, count_by_key
from mimeaccord.operators.records import extract_key, filter_property, filter_tools
from mimeaccord.operators.verdicts import pivot_verdicts
from mimeaccord.plans.ingest import ingest_records as ingest
from mimeaccord.plans.ingest import read_records
from mimeaccord.settings import DEFAULT_TOOLS, MIME
from mimeaccord.sources.sinks import write_tsv
from mimeaccord.sources.tables import ident_lines
from mimeaccord.sources.textfiles import scan_lines
from mimeaccord.workspace import new_work_dir


def write_tsv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key line counts written as ``key<TAB>n`` text, read back as ``line``."""
    counts = count_by_key(extract_key(ident_lines(spark, folder), keep=()))
    out = write_tsv(counts, "key", "n", f"{new_work_dir(spark, 'write-tsv')}/output")
    return scan_lines(spark, out, line_end="\n").select("line")


def ingest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ``ident_lines`` into a new records table and return that table."""
    target = ingest(spark, ident_lines(spark, folder), f"{new_work_dir(spark, 'ingest')}/tables")
    return read_records(spark, target)


def counts_from_records(records: DataFrame) -> DataFrame:
    """Agreement counts over a records table; its filters reach the Parquet scan."""
    compared = filter_tools(filter_property(records, MIME), DEFAULT_TOOLS)
    return count_agreements(pivot_verdicts(compared, DEFAULT_TOOLS), DEFAULT_TOOLS)


def agreement_counts_from_records(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement counts computed from the columnar records table written by ingestion."""
    target = ingest(spark, ident_lines(spark, folder), f"{new_work_dir(spark, 'ingest')}/tables")
    return counts_from_records(read_records(spark, target))
