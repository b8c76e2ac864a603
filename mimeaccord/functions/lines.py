"""Expressions that turn one raw identification line into fields.

A line is prepared before it is split: one leading byte-order mark (U+FEFF) and one
trailing carriage return are not part of it, and trailing tabs are dropped, as Java's
``String.split`` drops trailing empty fields. A prepared line that splits on tabs into
exactly four fields is a record ``path, tool, property, result``. Nothing is trimmed,
unquoted or case-folded; a leading empty field is the empty path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
BOM = "\ufeff"
CR = "\r"


def strip_line_terminator(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing U+000D, in a single substring."""
    start = F.when(line.startswith(BOM), F.lit(2)).otherwise(F.lit(1))
    cut = F.when(line.endswith(CR), F.lit(1)).otherwise(F.lit(0))
    return F.substr(line, start, F.length(line) - (start - 1) - cut)


def prepare_line(line: Column) -> Column:
    """The line without terminator marks and without trailing tabs."""
    return F.rtrim(strip_line_terminator(line), F.lit(TAB))


def fields(prepared: Column) -> Column:
    """All tab-separated fields of a prepared line; an empty line has one empty field."""
    return F.split(prepared, TAB, -1)


def once(value: Column) -> Column:
    """``value`` as a generator of exactly one row, so Spark evaluates it once per row.

    Catalyst copies a projected expression into every later filter and projection that
    uses it; for the line split that means splitting each line several times. A column
    produced by a generator is materialised instead, and filters on it stay above it.
    Select it with :meth:`Column.alias` like any other column.
    """
    return F.explode(F.array(value))


def field_count(prepared: Column) -> Column:
    """Number of tab-separated fields of a prepared line."""
    return F.size(fields(prepared))


def first_field(line: Column) -> Column:
    """Text before the first tab, or the whole line without its terminator marks."""
    return F.substring_index(strip_line_terminator(line), TAB, 1)


def has_property(line: Column, prop: str) -> Column:
    """Cheap necessary condition for a record with property ``prop``.

    A record's third field is surrounded by tabs, so a line without ``<TAB>prop<TAB>``
    cannot be such a record. Used to skip most lines before splitting them.
    """
    return line.contains(f"{TAB}{prop}{TAB}")
