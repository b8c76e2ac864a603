"""Training examples that ask for the middle of a document, given what stands before and after it.

A document is cut at two line ends, drawn from a hash of its id, and its three parts are put
together with the middle last. A cut is a rank (so many lines) and has to become a place in
the text. The places of all line ends are kept as a learned index: lines are of similar
length, so a few straight segments predict each place from its rank within a fixed
error, and one byte per line corrects the prediction exactly.
"""

from __future__ import annotations

import hashlib
from array import array
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimeaccord.llm.common import map_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
# Percent of the documents that are cut, and of those the percent with the suffix in front.
CUT_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
# Characters by which a segment may miss a place; with rounding, a correction still fits in a byte.
MAX_ERROR = 120


def line_ends(text: str) -> list[int]:
    """0 and the place behind every line of ``text``; a line keeps its line feed."""
    ends = [0, *accumulate(len(line) + 1 for line in text.split("\n"))]
    ends[-1] -= 1
    if ends[-1] == ends[-2]:
        ends.pop()
    return ends


class RankIndex:
    """Ascending ``places`` by rank, as straight segments and what each place is away from them."""

    def __init__(self, places: Sequence[int], error: int = MAX_ERROR):
        self.first: list[int] = []
        self.lines: list[tuple[int, float]] = []
        self.residuals = array("b" if error < 127 else "q")
        start, low, high = 0, float("-inf"), float("inf")
        for rank in range(1, len(places)):
            run, rise = rank - start, places[rank] - places[start]
            # Slopes that keep this place, too, within the error.
            least, most = max(low, (rise - error) / run), min(high, (rise + error) / run)
            if least > most:
                self._close(places, start, rank, (low + high) / 2)
                start, low, high = rank, float("-inf"), float("inf")
            else:
                low, high = least, most
        self._close(places, start, len(places), (low + high) / 2)

    def _close(self, places: Sequence[int], start: int, end: int, slope: float) -> None:
        base, slope = places[start], slope if end - start > 1 else 0.0
        self.first.append(start)
        self.lines.append((base, slope))
        self.residuals.extend([places[rank] - base - round(slope * (rank - start)) for rank in range(start, end)])

    def __getitem__(self, rank: int) -> int:
        """The exact place of ``rank``."""
        at = bisect_right(self.first, rank) - 1
        base, slope = self.lines[at]
        return base + round(slope * (rank - self.first[at])) + self.residuals[rank]


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearranged(
    text: str, numbers: Sequence[int], cut_percent: int = CUT_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT
) -> tuple[int, str, int | None, int | None, str]:
    """``(lines, form, prefix_chars, middle_chars, output)`` of one text, cut by four ``numbers``."""
    ends = line_ends(text)
    lines = len(ends) - 1
    if not text or numbers[2] % 100 >= cut_percent or PREFIX in text or SUFFIX in text or MIDDLE in text:
        return lines, "plain", None, None, text
    index = RankIndex(ends)
    first, last = (index[rank] for rank in sorted((numbers[0] % (lines + 1), numbers[1] % (lines + 1))))
    before, middle, after = text[:first], text[first:last], text[last:]
    if numbers[3] % 100 < suffix_first:
        return lines, "spm", first, last - first, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    return lines, "psm", first, last - first, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"


def transformed(
    docs: DataFrame, seed: int = SEED, cut_percent: int = CUT_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` counts lines. ``form`` tells the order of the parts in ``output``: ``psm`` (prefix,
    suffix, middle), ``spm``, or ``plain`` for a text that is left as it is: an empty or null
    one, one that holds a marker itself, and those beyond ``cut_percent``. Lengths count
    code points and are null for plain texts. Rows that repeat a ``doc_id``, and rows without one,
    are each cut by the same numbers.
    """
    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        rows = [rearranged(text.as_py() or "", draws(doc, seed), cut_percent, suffix_first) for doc, text in zip(ids, texts)]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), cut, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`transformed` made ``output`` from. Each marker stands in it once."""
    middle = F.substring_index(output, MIDDLE, -1)
    parts = F.substring_index(output, MIDDLE, 1)
    prefix = F.when(form == "psm", F.substring_index(parts, SUFFIX, 1)).otherwise(parts)
    suffix = F.when(form == "spm", F.substring_index(parts, PREFIX, 1)).otherwise(parts)
    whole = F.concat(F.substring_index(prefix, PREFIX, -1), middle, F.substring_index(suffix, SUFFIX, -1))
    return F.when(form == "plain", output).otherwise(whole)
