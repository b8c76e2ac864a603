"""From raw lines to records.

``parse_records`` keeps the lines that are records and names their four fields;
``filter_property`` and ``filter_tools`` narrow them to what is compared;
``extract_key`` reads any tab-separated line as a key with weight one;
``split_records`` sorts every line into the records or the quarantine.
All of them are narrow transformations: no shuffle, and filters stay next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimeaccord.functions.lines import fields, first_field, has_property, once, prepare_line
from mimeaccord.settings import DEFAULT_TOOLS, MIME

RECORD_FIELDS = ("path", "tool", "property", "result")


def _others(df: DataFrame, line_col: str, keep: Sequence[str] | None) -> list[str]:
    return [c for c in df.columns if c != line_col] if keep is None else list(keep)


def parse_records(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] | None = None,
    property_hint: str | None = None,
) -> DataFrame:
    """Lines that split into exactly four fields, as ``path, tool, property, result``.

    ``keep`` names the columns carried along (default: all but the line). With
    ``property_hint``, lines that cannot hold a record of that property are skipped
    by a substring test before any splitting; the result is the same, only cheaper.
    """
    cols = _others(lines, line_col, keep)
    source = lines
    if property_hint is not None:
        source = source.where(has_property(F.col(line_col), property_hint))
    split = source.select(*cols, once(fields(prepare_line(F.col(line_col)))).alias("_fields"))
    return split.where(F.size("_fields") == 4).select(
        *cols, *[F.get("_fields", i).alias(name) for i, name in enumerate(RECORD_FIELDS)]
    )


def filter_property(records: DataFrame, prop: str = MIME) -> DataFrame:
    """Records whose property is exactly ``prop`` (case-sensitive, untrimmed)."""
    return records.where(F.col("property") == prop)


def filter_tools(records: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """Records of the listed tools only, names compared exactly."""
    return records.where(F.col("tool").isin(list(tools)))


def compared_records(
    lines: DataFrame,
    tools: Sequence[str] = DEFAULT_TOOLS,
    prop: str = MIME,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Records of the compared tools and property: the input of every verdict."""
    parsed = parse_records(lines, keep=keep, property_hint=prop)
    return filter_tools(filter_property(parsed, prop), tools)


def extract_key(lines: DataFrame, line_col: str = "line", keep: Sequence[str] | None = None) -> DataFrame:
    """Each line's first tab-separated field as ``key`` with ``n = 1``."""
    cols = _others(lines, line_col, keep)
    return lines.select(
        *cols, first_field(F.col(line_col)).alias("key"), F.lit(1).cast("long").alias("n")
    )


def rejection_reason(field_total: Column, prepared: Column) -> Column:
    """Why a prepared line is not a record; null for records."""
    return (
        F.when(field_total == 4, F.lit(None).cast("string"))
        .when(prepared == "", F.lit("empty line"))
        .when(field_total < 4, F.lit("too few fields"))
        .otherwise(F.lit("too many fields"))
    )


def tag_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] | None = None) -> DataFrame:
    """Every line with its split ``_fields``, ``fields`` count and ``reason`` (null for records)."""
    cols = _others(lines, line_col, keep)
    parts = F.struct(prepare_line(F.col(line_col)).alias("prepared"), F.col(line_col).alias("raw"))
    split = lines.select(*cols, once(parts).alias("_line"))
    tagged = split.select(
        *cols,
        F.col("_line.raw").alias(line_col),
        F.col("_line.prepared").alias("_prepared"),
        once(fields(F.col("_line.prepared"))).alias("_fields"),
    )
    return tagged.withColumn("fields", F.size("_fields")).withColumn(
        "reason", rejection_reason(F.col("fields"), F.col("_prepared"))
    )


def split_records(
    lines: DataFrame, line_col: str = "line", keep: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)``: every line goes to exactly one of them.

    The quarantine keeps the raw line, its field count and a ``reason``.
    """
    cols = _others(lines, line_col, keep)
    tagged = tag_lines(lines, line_col, keep)
    records = tagged.where(F.col("reason").isNull()).select(
        *cols, *[F.get("_fields", i).alias(name) for i, name in enumerate(RECORD_FIELDS)]
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*cols, line_col, "fields", "reason")
    return records, quarantine
