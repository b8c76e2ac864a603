"""The mix of sources, worked out in parallel stretches, against a schedule worked out slot by slot."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from mimeaccord.llm import interleave


def slot_by_slot(blocks, period, slots):
    """The plain schedule: in each slot, the released block that is due first."""
    done, order = dict.fromkeys(blocks, 0), []
    for slot in range(slots):
        released = [k for k, n in done.items() if n * period // blocks[k] <= slot]
        first = min(released, key=lambda k: (-(-(done[k] + 1) * period // blocks[k]), str(k)))
        order.append((first, done[first], slot))
        done[first] += 1
    return order


@pytest.mark.parametrize("seed", range(12))
def test_stretches_equal_the_whole_schedule(seed):
    rng = random.Random(seed)
    weights = {f"s{i:02}": rng.random() ** rng.choice([1, 4]) + 1e-3 for i in range(rng.randint(1, 12))}
    blocks = interleave.blocks_per_period(weights, interleave.PERIOD)
    whole = slot_by_slot(blocks, interleave.PERIOD, 3000)
    for start in rng.sample(range(3000), 12):
        assert list(interleave.fair_slots(blocks, interleave.PERIOD, start, 3000)) == whole[start:]
        counts = Counter(name for name, _, _ in whole[:start])
        assert interleave.blocks_before(blocks, interleave.PERIOD, start) == {k: counts[k] for k in blocks}


def test_tasks_place_every_block_once(spark):
    """Sources run out one after the other, and one has no weight."""
    stored = {"a": 4000, "b": 900, None: 77, "c": 1, "none": 5}
    weights = {"a": 0.2, "b": 0.5, None: 0.2, "c": 0.1, "none": 0.0}
    small = interleave.block_order(spark, weights, stored, task_slots=64)
    rows = sorted(small.collect(), key=lambda r: r["slot"])
    assert small.rdd.getNumPartitions() > 20
    assert [r["slot"] for r in rows] == list(range(4978))
    for name, n in stored.items():
        assert [r["_block"] for r in rows if r["_source"] == name] == (list(range(n)) if weights[name] else [])
    assert rows == sorted(interleave.block_order(spark, weights, stored).collect(), key=lambda r: r["slot"])


def test_no_source_with_a_weight(spark):
    assert interleave.block_order(spark, {"a": 0.0}, {"a": 3}).count() == 0
    assert interleave.block_order(spark, {}, {}).count() == 0
