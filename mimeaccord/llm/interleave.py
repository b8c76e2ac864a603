"""Interleaving of sources so that every stretch of the corpus keeps target weights.

Each source is cut into blocks of equal size. Block ``j`` of a source with weight ``w`` is
released at slot ``floor(j / w)`` and due by slot ``ceil((j + 1) / w)``; in every slot the
released block that is due first goes next (proportionate-fair scheduling). At any slot,
each source is less than one block away from its exact share.

Weights are whole multiples of ``1 / period``, with a period so long that the rounding never
adds up to a block. The order is worked out in parallel stretches. A schedule without idle slots
no longer depends on its past once every block that was open then is due, so a stretch is the
same whether it is worked out from the first slot on or from shortly before its own first one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mimeaccord.llm.common import ranked_in_groups, written
from mimeaccord.operators.context import sized_lookup

BLOCK_DOCS = 32
PERIOD = 1 << 50
# Slots that one task orders; more where a source's weight is so small that its blocks stay open for longer.
TASK_SLOTS = 1 << 20
# Blocks of the order that are handed on together.
ORDER_ROWS = 1 << 16
# Documents of the mix that are worked on together where their order matters.
STRETCH_DOCS = 2048


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> dict[str | None, float]:
    """Weights in proportion to each source's number of documents to the ``power``.

    Below 1 this raises small sources. One count per source reaches Spark's driver.
    """
    sizes = {r[0]: r["count"] ** power for r in docs.groupBy(source).count().collect()}
    return {k: v / sum(sizes.values()) for k, v in sizes.items()}


def blocks_per_period(weights: dict[str | None, float], period: int) -> dict[str | None, int]:
    """Whole blocks per period that come closest to ``weights``, at least one for a weight above zero."""
    wanted = {k: w for k, w in weights.items() if w > 0}
    if len(wanted) > period:
        raise ValueError(f"{len(wanted)} sources need a period of as many slots at least")
    total = sum(wanted.values())
    exact = {k: w / total * period for k, w in wanted.items()}
    blocks = {k: max(1, int(x)) for k, x in exact.items()}
    order = sorted(exact, key=lambda k: (blocks[k] - exact[k], str(k)))
    while (spare := period - sum(blocks.values())) > 0:
        for k in order[:spare]:
            blocks[k] += 1
    while sum(blocks.values()) > period:
        blocks[max(blocks, key=lambda k: (blocks[k] - exact[k] if blocks[k] > 1 else -period, str(k)))] -= 1
    return blocks


def longest_window(blocks: dict[str | None, int], period: int) -> int:
    """The most slots between the release of a block and the slot it is due by."""
    return period // min(blocks.values()) + 2


def fair_slots(blocks: dict[str | None, int], period: int, start: int = 0, end: int | None = None) -> Iterator[tuple[str | None, int, int]]:
    """``(source, block, slot)`` for the slots from ``start`` to before ``end``, by default a period.

    The earliest deadline among released blocks goes first. ``blocks`` are those per period, and no source runs out.
    """
    names = sorted(blocks, key=str)
    rates = [blocks[name] for name in names]
    first = max(0, start - longest_window(blocks, period))
    # Any state that keeps all deadlines will do here; the one with the most urgent blocks done always does.
    done = [first * rate // period for rate in rates]
    open_ = sorted((-(-(done[i] + 1) * period // rate), i) for i, rate in enumerate(rates) if first * rate % period)
    for _, i in open_[: first - sum(done)]:
        done[i] += 1
    releases = [(block * period // rate, i, block) for i, (rate, block) in enumerate(zip(rates, done))]
    heapq.heapify(releases)
    ready: list[tuple[int, int, int]] = []
    for slot in range(first, period if end is None else end):
        while releases and releases[0][0] <= slot:
            _, i, block = heapq.heappop(releases)
            heapq.heappush(ready, (-(-(block + 1) * period // rates[i]), i, block))
        _, i, block = heapq.heappop(ready)
        if slot >= start:
            yield names[i], block, slot
        heapq.heappush(releases, ((block + 1) * period // rates[i], i, block + 1))


def blocks_before(blocks: dict[str | None, int], period: int, slot: int) -> dict[str | None, int]:
    """How many blocks of each source :func:`fair_slots` places before ``slot``."""
    counts = {name: slot * rate // period for name, rate in blocks.items()}
    for name, block, _ in fair_slots(blocks, period, max(0, slot - longest_window(blocks, period)), slot):
        counts[name] = max(counts[name], block + 1)
    return counts


@dataclass(frozen=True)
class Leg:
    """A part of the mix with fixed weights: ``slots`` slots, with ``left`` blocks of each source still to place at its start."""

    slots: int
    blocks: dict[str | None, int]
    left: dict[str | None, int]
    period: int

    def placed(self, start: int, end: int) -> Iterator[tuple[str | None, int, int]]:
        """``(source, block, place)`` for the slots from ``start`` to before ``end``, both counted from the leg's start.

        Slots of sources that have run out are left out; places and blocks are counted from the leg's start, without gaps.
        """
        place = sum(min(n, self.left[name]) for name, n in blocks_before(self.blocks, self.period, start).items())
        for name, block, _ in fair_slots(self.blocks, self.period, start, end):
            if block < self.left[name]:
                yield name, block, place
                place += 1


def legs(weights: dict[str | None, float], stored: dict[str | None, int], period: int = PERIOD) -> list[Leg]:
    """The legs of a mix of ``stored`` blocks per source, until every source with a weight has run out.

    A leg ends when sources with half of its weight have run out, so at most about half of its slots are left out.
    """
    made: list[Leg] = []
    left = {name: n for name, n in stored.items() if n and weights.get(name, 0) > 0}
    while left:
        blocks = blocks_per_period({name: weights[name] for name in left}, period)
        ends = sorted((-(-n * period // blocks[name]), blocks[name]) for name, n in left.items())
        gone = accumulate(rate for _, rate in ends)
        slots = next(end for (end, _), rates in zip(ends, gone) if 2 * rates >= period)
        made.append(Leg(slots, blocks, left, period))
        counts = blocks_before(blocks, period, slots)
        left = {name: n - counts[name] for name, n in left.items() if n > counts[name]}
    return made


def block_order(spark: SparkSession, weights: dict[str | None, float], stored: dict[str | None, int], period: int = PERIOD, task_slots: int = TASK_SLOTS) -> DataFrame:
    """``_source, _block, slot``: the place of every block in the mix, from 0 and without gaps.

    Each task orders ``task_slots`` slots, or more where blocks stay open for longer than that.
    """
    parts = legs(weights, stored, period)
    tasks = []
    for i, leg in enumerate(parts):
        step = max(task_slots, 4 * longest_window(leg.blocks, period))
        tasks += [(i, start, min(start + step, leg.slots)) for start in range(0, leg.slots, step)]

    def order(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, start, end in frame.itertuples(index=False):
                leg = parts[i]
                before = sum(stored[name] for name in parts[0].left) - sum(leg.left.values())
                placed = ((name, stored[name] - leg.left[name] + block, before + place) for name, block, place in leg.placed(start, end))
                for some in batched(placed, ORDER_ROWS):
                    yield pd.DataFrame(some, columns=["_source", "_block", "slot"])

    spread = spark.createDataFrame(tasks, "leg int, start long, end long").repartition(max(1, len(tasks)))
    return spread.mapInPandas(order, "_source string, _block long, slot long")


def interleave(docs: DataFrame, weights: dict[str | None, float], source: str = "source", block_docs: int = BLOCK_DOCS, period: int = PERIOD) -> DataFrame:
    """``doc_id, source, block, slot, position`` for every row of ``docs``.

    ``position`` orders the mix and is unique, and ``slot`` numbers its blocks. Where a source
    has run out, the others keep their shares among themselves. Within a source, documents
    are shuffled by a hash of ``doc_id``. A null source is a source of its own. Sources
    without a weight follow after all others, with null ``slot``. No row is dropped.
    """
    rows = written(docs.select("doc_id", F.col(source).alias("source")), "sources")
    ranked = ranked_in_groups(rows, "source", "doc_id").withColumn("block", F.floor(F.col("_rank") / block_docs).cast("long"))
    stored = {r["source"]: -(-r["count"] // block_docs) for r in rows.groupBy("source").count().collect()}
    table, _ = sized_lookup(written(block_order(docs.sparkSession, weights, stored, period), "block-order"))
    joined = ranked.join(table, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
    within = F.pmod(F.col("_rank"), F.lit(block_docs))
    # Sources without a weight follow one after the other.
    last = [s for s in sorted(stored, key=str) if not weights.get(s, 0) > 0]
    starts = accumulate((stored[s] * block_docs for s in last), initial=1 << 60)
    tails = docs.sparkSession.createDataFrame(list(zip(last, starts)), StructType([StructField("_tail", rows.schema["source"].dataType), StructField("_start", LongType())]))
    joined = joined.join(F.broadcast(tails), F.col("source").eqNullSafe(F.col("_tail")), "left")
    position = F.coalesce(F.col("slot") * block_docs + within, F.col("_start") + F.col("_rank"))
    return joined.select("doc_id", "source", "block", "slot", position.alias("position"))


def in_mixed_order(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, sorted by their position in ``mix`` when written to files.

    Rows that repeat a ``doc_id`` stay together; those without one come first.
    """
    places, _ = sized_lookup(mix.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("position").alias("position")))
    # Packed into one column, so that no name of theirs can clash with those of the mix.
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"))
    placed = rows.join(places, F.col("row.doc_id") == F.col("doc_id"), "left")
    return placed.repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def stored_stretch(stretch_docs: int = STRETCH_DOCS) -> Column:
    """The number of the stretch of ``stretch_docs`` rows that a row of a stored table lies in.

    For tables that Spark has written in order, as those of :func:`in_mixed_order`: part files
    are numbered in that order, and no stretch goes beyond its file.
    """
    part = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).try_cast("long")
    within = F.floor(F.col("_metadata.row_index") / stretch_docs)
    return F.coalesce(part, F.lit(0)) * F.lit(1 << 15) + within
