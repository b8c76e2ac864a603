"""The Parquet tables of an identification site.

``ident_lines`` holds raw tool output, one row per delivered text line; ``ident_runs``
the identification runs; ``containers`` the archives they unpacked; ``tool_registry``
the tools the site knows. A folder holds each table as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_COLUMNS = ("run_id", "file_name", "line_no", "line", "received_at")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def ident_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``run_id, file_name, line_no, line, received_at``: one row per delivered line."""
    return read_table(spark, folder, "ident_lines")


def ident_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ident_runs")


def containers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "containers")


def tool_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tool_registry")


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table as a Structured Streaming source; new files under it arrive as new data.

    The path is given as a one-character glob, which matches the table whether it is a
    folder of part files or a single file (the file source reads a lone file only
    through a pattern). The schema is taken from the table, never inferred per batch.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
