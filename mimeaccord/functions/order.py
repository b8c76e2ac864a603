"""Input order and "last one seen" values.

Identification output is ordered by ``(received_at, run_id, file_name, line_no)``: when
a tool reports a property of a file several times, the last statement in that order
counts. A value is stamped with its order columns into one struct; ``max`` of such
structs is the last value. Because ``max`` is associative, stamped values can be
reduced in several steps (per run, then per archive; per batch, then across batches)
and still give the same winner. Exact copies of a row tie and carry the same value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_COLUMNS: tuple[str, ...] = ("received_at", "run_id", "file_name", "line_no")


def input_order(order_columns: Sequence[str] = ORDER_COLUMNS) -> Column:
    """The order columns as one comparable struct."""
    return F.struct(*[F.col(c) for c in order_columns])


def stamped(value: Column, order_columns: Sequence[str] = ORDER_COLUMNS) -> Column:
    """``struct(order columns..., value)``; the greatest such struct holds the last value."""
    return F.struct(*[F.col(c) for c in order_columns], value.alias("value"))
