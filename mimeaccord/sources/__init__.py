"""Sources and sinks: Parquet tables, folders of identification text files, TSV reports."""

from mimeaccord.sources.sinks import new_output_dir, write_sorted_tsv, write_tsv
from mimeaccord.sources.tables import (
    containers,
    ident_lines,
    ident_runs,
    read_table,
    stream_table,
    table_path,
    tool_registry,
)
from mimeaccord.sources.textfiles import FILE_ORDER_COLUMNS, scan_lines

__all__ = [
    "FILE_ORDER_COLUMNS",
    "containers",
    "ident_lines",
    "ident_runs",
    "new_output_dir",
    "read_table",
    "scan_lines",
    "stream_table",
    "table_path",
    "tool_registry",
    "write_sorted_tsv",
    "write_tsv",
]
