"""Loose comparison of MIME verdicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII capital letters and their lower-case forms, for case folding that leaves every
# other character alone.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def normalise_mime(verdict: Column) -> Column:
    """Cut at the first ``;``, trim U+0020 on both sides and lower-case A-Z only.

    ``Text/Plain; charset=UTF-8`` and ``text/plain `` both become ``text/plain``.
    """
    base = F.substring_index(verdict, ";", 1)
    return lower_ascii(F.trim(base, F.lit(" ")))
