"""File-to-file jobs over folders of identification text files.

* :func:`agreement_job` reads tool output (``path<TAB>tool<TAB>property<TAB>result``
  lines) and writes one ``pair<TAB>1`` marker line per file and agreeing tool pair.
* :func:`count_job` reads any tab-separated text and writes a sorted ``key<TAB>n``
  report of lines per first field.
* :func:`agreement_report_job` chains the two: markers, then the per-pair report.

Each job writes to a new folder ``<output_root>/<epoch ms>``, refuses to overwrite an
existing one, and returns the folder it wrote. Errors (a missing input folder, an
existing output folder) propagate. The chained job runs as two Spark jobs with the
marker files in between, so both results stay on disk.

Run from a shell: ``python -m mimeaccord.plans.jobs agreement|count|report <input> [output_root]``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mimeaccord.operators.agreement import agreement_markers, count_by_key
from mimeaccord.operators.records import compared_records, extract_key
from mimeaccord.operators.verdicts import numbered_tools, pivot_verdicts
from mimeaccord.settings import DEFAULT_TOOLS, MIME, pair_labels
from mimeaccord.sources.sinks import TAB, write_sorted_tsv, write_tsv
from mimeaccord.sources.textfiles import FILE_ORDER_COLUMNS, scan_lines

DEFAULT_OUTPUT_ROOT = "output"


def folder_markers(
    spark: SparkSession, input_dir: str, tools: Sequence[str] = DEFAULT_TOOLS, prop: str = MIME
) -> DataFrame:
    """``pair, n = 1`` per file and agreeing pair of the text files in ``input_dir``."""
    records = compared_records(scan_lines(spark, input_dir), tools, prop, keep=FILE_ORDER_COLUMNS)
    numbered, names = numbered_tools(records, tools)
    return agreement_markers(pivot_verdicts(numbered, names, order=FILE_ORDER_COLUMNS), names, labels=pair_labels(tools))


def folder_key_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """``key, n``: lines per first tab-separated field of the text files in ``input_dir``."""
    return count_by_key(extract_key(scan_lines(spark, input_dir), keep=()))


def agreement_job(
    spark: SparkSession,
    input_dir: str,
    output_root: str = DEFAULT_OUTPUT_ROOT,
    tools: Sequence[str] = DEFAULT_TOOLS,
    prop: str = MIME,
) -> str:
    """Write marker lines for ``input_dir`` to a new folder; return that folder."""
    return write_tsv(folder_markers(spark, input_dir, tools, prop), "pair", "n", output_root)


def count_job(spark: SparkSession, input_dir: str, output_root: str = DEFAULT_OUTPUT_ROOT) -> str:
    """Write the sorted per-key line counts of ``input_dir`` as one file; return its folder."""
    return write_sorted_tsv(folder_key_counts(spark, input_dir), "key", "n", output_root)


def agreement_report_job(
    spark: SparkSession,
    input_dir: str,
    output_root: str = DEFAULT_OUTPUT_ROOT,
    tools: Sequence[str] = DEFAULT_TOOLS,
    prop: str = MIME,
) -> tuple[str, str]:
    """Run :func:`agreement_job`, then :func:`count_job` on its markers.

    Returns ``(marker folder, report folder)``.
    """
    markers_dir = agreement_job(spark, input_dir, output_root, tools, prop)
    report_dir = count_job(spark, markers_dir, output_root)
    return markers_dir, report_dir


def read_report(spark: SparkSession, folder: str, key: str = "key") -> DataFrame:
    """A written ``key<TAB>n`` folder as rows ``key, n``."""
    lines = scan_lines(spark, folder, line_end="\n")
    return lines.select(
        F.substring_index("line", TAB, 1).alias(key),
        F.substring_index("line", TAB, -1).cast("long").alias("n"),
    )


def read_sorted_report(spark: SparkSession, folder: str, key: str = "key") -> DataFrame:
    """A written one-file report, rows in file order."""
    lines = scan_lines(spark, folder, line_end="\n").orderBy(*FILE_ORDER_COLUMNS)
    return lines.select(
        F.substring_index("line", TAB, 1).alias(key),
        F.substring_index("line", TAB, -1).cast("long").alias("n"),
    )


def main(argv: list[str] | None = None) -> int:
    """Command line: run one job and print the folder(s) it wrote."""
    parser = argparse.ArgumentParser(prog="mimeaccord.plans.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["agreement", "count", "report"])
    parser.add_argument("input_dir", help="folder of identification (or marker) text files")
    parser.add_argument("output_root", nargs="?", default=DEFAULT_OUTPUT_ROOT)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"mimeaccord-{args.job}").getOrCreate()
    if args.job == "agreement":
        print(agreement_job(spark, args.input_dir, args.output_root))
    elif args.job == "count":
        print(count_job(spark, args.input_dir, args.output_root))
    else:
        for folder in agreement_report_job(spark, args.input_dir, args.output_root):
            print(folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
