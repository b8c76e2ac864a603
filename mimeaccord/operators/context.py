"""Run and archive context for records: which container and collection a run belongs to.

Runs and containers are far smaller than the line table, but they grow with it, so a
lookup is broadcast only after its row count and byte size have been checked; beyond the
limit the join is left to a shuffle, with AQE splitting skewed run ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped to every task instead of shuffled: rows and bytes.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 * 1024 * 1024


def row_bytes(lookup: DataFrame):
    """Approximate bytes of a row: string and binary lengths, 8 bytes for anything else."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        if f.dataType.typeName() in ("string", "binary")
        else F.lit(8)
        for f in lookup.schema.fields
    ]
    return sum(sizes, F.lit(0))


def fits_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``lookup`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    One distributed aggregation over the lookup (combined map-side, one row per task);
    no rows are gathered in one place to measure them.
    """
    probe = lookup.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(lookup)).alias("bytes"))
    row = probe.collect()[0]
    return within_broadcast_limits(row["rows"], row["bytes"], max_rows, max_bytes)


def within_broadcast_limits(
    rows: int, size: int | None, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES
) -> bool:
    """The broadcast limits applied to a measured row count and byte estimate."""
    return rows <= max_rows and (size or 0) <= max_bytes


def sized_lookup(
    lookup: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """``(lookup, small)``; a small lookup carries a broadcast hint."""
    small = fits_broadcast(lookup, max_rows, max_bytes)
    return (F.broadcast(lookup) if small else lookup), small


def run_containers(runs: DataFrame) -> DataFrame:
    """``run_id, container_id``."""
    return runs.select("run_id", "container_id")


def run_collections(runs: DataFrame, containers: DataFrame) -> DataFrame:
    """``run_id, container_id, collection``; a run without a container row gets null."""
    return run_archive_attribute(runs, containers, "collection").select("run_id", "container_id", "collection")


def run_archive_attribute(runs: DataFrame, containers: DataFrame, attribute: str) -> DataFrame:
    """``run_id, container_id, <attribute>`` of the run's archive; null without a container row."""
    archives = containers.select("container_id", attribute)
    return runs.select("run_id", "container_id").join(archives, "container_id", "left")
