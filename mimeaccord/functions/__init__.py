"""Column expressions: line preparation, field splitting, input order and MIME normalisation.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's built-in
functions, so it runs inside whole-stage code generation with no Python per row.
"""

from mimeaccord.functions.lines import (
    field_count,
    fields,
    first_field,
    has_property,
    once,
    prepare_line,
    strip_line_terminator,
)
from mimeaccord.functions.mime import normalise_mime
from mimeaccord.functions.order import ORDER_COLUMNS, input_order, stamped

__all__ = [
    "ORDER_COLUMNS",
    "field_count",
    "fields",
    "first_field",
    "has_property",
    "input_order",
    "normalise_mime",
    "once",
    "prepare_line",
    "stamped",
    "strip_line_terminator",
]
