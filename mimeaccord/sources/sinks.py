"""Key and count reports as tab-separated text.

Each row becomes ``key<TAB>n``: the key byte for byte, with no header, quoting,
escaping or trimming. Output goes to a new folder ``<root>/<epoch ms>``; Spark's
default save mode refuses an existing folder, so nothing is ever overwritten.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimeaccord.workspace import new_work_dir

TAB = "\t"


def new_output_dir(output_root: str) -> str:
    """``<output_root>/<current epoch milliseconds>``."""
    return f"{output_root.rstrip('/')}/{int(time.time() * 1000)}"


def _tsv_lines(rows: DataFrame, key: str, n: str) -> DataFrame:
    return rows.select(F.concat_ws(TAB, F.col(key), F.col(n).cast("string")).alias("value"))


def write_tsv(rows: DataFrame, key: str = "key", n: str = "n", output_root: str = "output") -> str:
    """Write ``key<TAB>n`` lines in parallel part files; return the new folder."""
    out = new_output_dir(output_root)
    _tsv_lines(rows, key, n).write.mode("errorifexists").text(out)
    return out


def write_sorted_tsv(
    rows: DataFrame, key: str = "key", n: str = "n", output_root: str = "output"
) -> str:
    """Write one report file sorted by key bytes; return the new folder.

    The rows are sorted in parallel, into a work folder whose files follow each other in key order. These
    are then appended as streams of bytes, so neither sorting nor memory is bound to one task.
    """
    spark, out = rows.sparkSession, new_output_dir(output_root)
    work = new_work_dir(spark, "sorted-report")
    _tsv_lines(rows.orderBy(F.col(key)), key, n).write.option("compression", "none").text(work)
    hadoop = spark._jvm.org.apache.hadoop
    settings = spark._jsc.hadoopConfiguration()
    source, target = hadoop.fs.Path(work), hadoop.fs.Path(out)
    read_from, write_to = source.getFileSystem(settings), target.getFileSystem(settings)
    if write_to.exists(target):
        raise FileExistsError(out)
    parts = sorted(str(f.getPath()) for f in read_from.listStatus(source) if f.getPath().getName().startswith("part-"))
    # Readers skip the name that the report has until it is complete.
    unfinished = hadoop.fs.Path(f"{out}/_report.txt")
    report = write_to.create(unfinished, False)
    try:
        for part in parts:
            content = read_from.open(hadoop.fs.Path(part))
            try:
                hadoop.io.IOUtils.copyBytes(content, report, settings, False)
            finally:
                content.close()
    finally:
        report.close()
    write_to.rename(unfinished, hadoop.fs.Path(f"{out}/report.txt"))
    return out
