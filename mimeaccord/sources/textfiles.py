"""Folders of identification text files, one row per line.

Every file of the folder and its subfolders is read; files and subfolders with names
starting with ``_`` or ``.`` are skipped, and folder names add no column. LF, CRLF and lone CR end a line,
a leading byte-order mark is not part of the first line, and invalid UTF-8 bytes become
U+FFFD before any comparison. A missing folder is an error; an empty folder has no rows.

Each row carries its place in the input, ``(source, file path, split start, row id)``:
files in name order, then lines in file order. The row id is increasing within a
split, and the split start orders the splits of one file, so the order does not depend
on how files are split into partitions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_ORDER_COLUMNS = ("source", "source_path", "split_start", "row_id")


def _folder_path(spark: SparkSession, folder: str) -> str:
    """The absolute path of ``folder`` without scheme, up to its first pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    full = system.makeQualified(path).toUri().getPath()
    return re.split(r"/[^/]*[*?\[{]", full, maxsplit=1)[0]


def _decoded(name: str) -> Column:
    """File metadata has names percent-encoded, with ``+`` as it is."""
    decoded = F.url_decode(F.replace(F.col(name), F.lit("+"), F.lit("%2B")))
    return F.when(F.contains(F.col(name), F.lit("%")), decoded).otherwise(F.col(name))


def scan_lines(spark: SparkSession, folder: str, line_end: str | None = None) -> DataFrame:
    """``source, line`` plus the order columns :data:`FILE_ORDER_COLUMNS`.

    ``line_end`` names the only line end to split at, for files whose lines may hold a CR.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    raw = (reader if line_end is None else reader.option("lineSep", line_end)).text(folder)
    scanned = raw.select(
        _decoded("_metadata.file_name").alias("source"),
        _decoded("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.make_valid_utf8("value").alias("line"),
    )
    top = F.lit(_folder_path(spark, folder))
    below = F.substr("source_path", F.instr("source_path", top) + F.length(top))
    # Names are looked at closely only where a quick test finds one that could be hidden.
    path = F.col("source_path")
    return scanned.where(~((F.contains(path, F.lit("/_")) | F.contains(path, F.lit("/."))) & below.rlike("(^|/)[_.]")))
