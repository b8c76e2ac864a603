"""Near-duplicate embeddings by search in a pruned neighbour graph.

Vectors of a label are dealt to overlapping shards around sampled centres. Each shard links
its vectors to near ones in different directions only (robust pruning), and a vector's
links from all its shards are united. Every vector is then searched for: from the medoid
of a cell, and from the vector's own links, the search walks towards it and, once within
range, goes on through everything in range. Found pairs are verified by their cosine in
double precision, and the result is audited against brute force for a sample of every label's
vectors. While too many links are missed, the search is repeated over more cells, and in the
end by comparing all vectors of a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimeaccord.llm.common import written
from mimeaccord.llm.components import components

THRESHOLD = 0.93
# Vectors per centre, and the largest number of centres; shards grow beyond it.
SHARD_VECTORS = 2000
MAX_CENTRES = 20_000
# Shards a vector is linked in, and cells it is searched for in.
OVERLAP = 2
PROBES = 4
# Links kept per vector and shard, and the nearest vectors they are chosen from.
LINKS = 16
POOL = 48
STRETCH = 1.2
STEPS = 12
# Centres this close to a vector's own share one dense group, so their cells are searched too.
SAME_GROUP = 0.8
# Queries searched for together.
BLOCK = 512
# Vectors audited per label among those with links and those without; of the latter so many that
# a loss beyond LEAST_RECALL shows in about SEEN_LOST of them, within MOST_AUDITED.
AUDITED = 200
SEEN_LOST = 5
MOST_AUDITED = 20_000
LEAST_RECALL = 0.9
# Vectors that the audited ones are compared with at a time.
SLICE = 20_000


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``space, unit, id, copies``: every distinct usable vector once, scaled to length one.

    ``space`` is its label and dimension, ``id`` the smallest ``vec_id`` with this vector.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(usable)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    once = rows.groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("id"), F.count(F.lit(1)).alias("copies"))
    scaled = once.withColumn("embedding", F.col("embedding").cast("array<double>")).withColumn("_length", length).where("_length > 0")
    space = F.concat_ws("/", F.col("label").cast("string"), F.size("embedding").cast("string"))
    return scaled.select(space.alias("space"), F.transform("embedding", lambda x: x / F.col("_length")).alias("unit"), "id", "copies")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def sampled_centres(units: DataFrame) -> dict[str, np.ndarray]:
    """Per space, about one random vector in :data:`SHARD_VECTORS`, at least one; bounded by :data:`MAX_CENTRES`."""
    sizes = {r["space"]: r["count"] for r in units.groupBy("space").count().collect()}
    every = max(SHARD_VECTORS, sum(sizes.values()) / MAX_CENTRES)
    draw = F.pmod(F.xxhash64(F.lit("centre"), "id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    share = F.lit(1.0 / every)
    drawn = units.where(draw < share).select("space", "id", "unit")
    firsts = units.groupBy("space").agg(F.min(F.struct("id", "unit")).alias("f")).select("space", "f.id", "f.unit")
    rows = sorted(drawn.union(firsts).distinct().collect(), key=lambda r: (r["space"], r["id"]))
    return {s: np.array([r["unit"] for r in rows if r["space"] == s]) for s in sizes}


def placed(units: DataFrame, centres: dict[str, np.ndarray], probes: int) -> DataFrame:
    """``units`` with ``cells``, numbers of the nearest centres, nearest first, and those of the same dense group."""

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups: dict[tuple[str, int], np.ndarray] = {}
        for frame in frames:
            cells = pd.Series([None] * len(frame), index=frame.index, dtype=object)
            for space, whole in frame.groupby("space"):
                every = centres[space]
                for at in range(0, len(whole), BLOCK):
                    part = whole.iloc[at : at + BLOCK]
                    cosines = _matrix(part["unit"]) @ every.T
                    for row, found in zip(part.index, cosines):
                        nearest = np.argpartition(-found, probes - 1)[:probes] if probes < len(found) else np.arange(len(found))
                        nearest = nearest[np.argsort(-found[nearest], kind="stable")]
                        first = (space, int(nearest[0]))
                        if first not in groups:
                            groups[first] = np.flatnonzero(every @ every[first[1]] >= SAME_GROUP)
                        more = groups[first]
                        cells[row] = [*nearest, *more[~np.isin(more, nearest)]]
            yield frame.assign(cells=cells)

    return units.mapInPandas(near, "space string, unit array<double>, id long, copies long, cells array<int>")


def pruned_links(units: np.ndarray) -> list[np.ndarray]:
    """For each row of ``units``, up to :data:`LINKS` near rows, none much nearer to another link than to the row."""
    links: list[np.ndarray] = []
    pool = min(POOL, len(units) - 1)
    for at in range(0, len(units), BLOCK):
        own = np.arange(at, min(at + BLOCK, len(units)))
        cosines = units[own] @ units.T
        cosines[np.arange(len(own)), own] = -np.inf
        near = np.argpartition(-cosines, pool - 1, axis=1)[:, :pool] if pool else np.zeros((len(own), 0), int)
        for i, row in enumerate(near):
            row = row[np.argsort(-cosines[i, row], kind="stable")]
            apart, kept = 2 - 2 * cosines[i, row], []
            between = 2 - 2 * units[row] @ units[row].T
            open_ = np.ones(len(row), bool)
            while open_.any() and len(kept) < LINKS:
                first = int(np.argmax(open_))
                kept.append(row[first])
                open_ &= STRETCH**2 * between[first] > apart
                open_[first] = False
            links.append(np.array(kept, int))
    return links


def neighbour_graph(shards: DataFrame) -> DataFrame:
    """``id, links``: pruned links of each vector, united over all its shards (``space, cell``)."""

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["id"].to_numpy()
        return pd.DataFrame({"id": ids, "links": [ids[row] for row in pruned_links(_matrix(frame["unit"]))]})

    lists = shards.groupBy("space", "cell").applyInPandas(build, "id long, links array<long>")
    # At most OVERLAP lists of LINKS entries each.
    return lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))


class _Links:
    """Links of the rows of a cell, walked in both directions."""

    def __init__(self, links: list[np.ndarray]):
        rows = np.repeat(np.arange(len(links)), list(map(len, links)))
        pairs = np.stack([rows, np.concatenate(links).astype(int)])
        rows, self.ends = np.unique(np.hstack([pairs, pairs[::-1]]), axis=1)
        self.first = np.searchsorted(rows, np.arange(len(links) + 1))

    def of(self, who: np.ndarray, what: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every link of ``what``, each with the entry of ``who`` beside it."""
        n = self.first[what + 1] - self.first[what]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(who, n), self.ends[np.repeat(self.first[what], n) + within]


def _walk(queries: np.ndarray, starts: list[np.ndarray], units: np.ndarray, links: _Links, threshold: float) -> np.ndarray:
    """Which of ``units`` each query finds in range."""
    cosines = np.full((len(queries), len(units)), -np.inf)
    waiting = np.zeros(cosines.shape, bool)

    def reach(who: np.ndarray, what: np.ndarray) -> None:
        new = cosines[who, what] == -np.inf
        who, what = who[new], what[new]
        cosines[who, what] = np.einsum("ij,ij->i", queries[who], units[what])
        waiting[who, what] = True

    medoid = int(np.argmax(units @ units.mean(0)))
    for i, own in enumerate(starts):
        reach(np.full(len(own) + 1, i), np.append(own, medoid))
    every = np.arange(len(queries))
    for _ in range(STEPS):
        best = np.where(waiting, cosines, -np.inf).argmax(1)
        who = every[waiting[every, best]]
        if not len(who):
            break
        waiting[who, best[who]] = False
        reach(*links.of(who, best[who]))
    # From here on, everything in range is followed.
    while True:
        who, what = np.nonzero(waiting & (cosines >= threshold))
        if not len(who):
            return cosines >= threshold
        waiting[who, what] = False
        for at in range(0, len(who), 1 << 15):
            part = slice(at, at + (1 << 15))
            reach(*links.of(who[part], what[part]))


def _joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``a, b`` reduced to one link per node, to a smaller node it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(nodes))
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (low == before).all():
            return nodes[low != np.arange(len(nodes))], nodes[low[low != np.arange(len(nodes))]]


def searched(units: DataFrame, graph: DataFrame, threshold: float, exhaustive: bool = False) -> DataFrame:
    """Rows ``id, n, other``: vectors found to be linked with ``id`` in one cell (``n``), or a link to ``other``.

    Each vector is kept in its nearest cell alone. A pair found from either end counts for both: where two
    vectors are searched for in each other's cells, the cell with the lower number decides.
    An ``exhaustive`` search compares with all vectors of a cell instead of walking the graph.
    """

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id", ignore_index=True)
        base = frame[frame["home"]]
        if not len(base):
            return pd.DataFrame({"id": [], "n": [], "other": []}, dtype="Int64")
        ids, copies, units_, cell = base["id"].to_numpy(), base["copies"].to_numpy(), _matrix(base["unit"]), int(base["cell"].iloc[0])
        counts, out = np.zeros(len(ids), np.int64), []

        def local(links: np.ndarray) -> np.ndarray:
            at = np.searchsorted(ids, links)
            return at[(at < len(ids)) & (ids[np.minimum(at, len(ids) - 1)] == links)]

        table = None if exhaustive else _Links([local(np.asarray(x)) for x in base["links"]])

        def found(part: pd.DataFrame) -> np.ndarray:
            if table is None:
                return _matrix(part["unit"]) @ units_.T >= threshold
            starts = [local(np.append(x, i)) for x, i in zip(part["links"], part["id"])]
            return _walk(_matrix(part["unit"]), starts, units_, table, threshold)

        def link(asked: np.ndarray, pairs: np.ndarray) -> None:
            who, what = np.nonzero(pairs)
            if len(who):
                a, b = _joined(asked[who], ids[what])
                out.append(pd.DataFrame({"id": a, "n": pd.NA, "other": b}).astype("Int64"))

        # Within the cell: a bit for every two vectors, so that each can be looked up from its other end.
        bits = np.concatenate([np.packbits(found(base.iloc[at : at + BLOCK]), axis=1) for at in range(0, len(ids), BLOCK)])
        for at in range(0, len(ids), BLOCK):
            own = np.arange(at, min(at + BLOCK, len(ids)))
            pairs = np.unpackbits(bits[own], axis=1, count=len(ids)).astype(bool)
            pairs |= np.unpackbits(bits[:, at // 8 : -(-(at + BLOCK) // 8)], axis=1)[:, : len(own)].T.astype(bool)
            pairs[np.arange(len(own)), own] = False
            counts[own] += pairs @ copies
            link(ids[own], pairs)

        # From other cells: pairs that the asking vector's own cell decides are left to it.
        guests = frame[~frame["home"]]
        asks_there: dict[int, list[int]] = {}
        for i, cells in enumerate(base["cells"]):
            for other in cells:
                if other < cell:
                    asks_there.setdefault(int(other), []).append(i)
        for at in range(0, len(guests), BLOCK):
            part = guests.iloc[at : at + BLOCK]
            asked, pairs = part["id"].to_numpy(), found(part)
            for i, cells in enumerate(part["cells"]):
                pairs[i, asks_there.get(int(cells[0]), [])] = False
            counts += part["copies"].to_numpy() @ pairs
            some = np.flatnonzero(pairs.any(1))
            out.append(pd.DataFrame({"id": asked[some], "n": (pairs @ copies)[some], "other": pd.NA}).astype("Int64"))
            link(asked, pairs)
        some = np.flatnonzero(counts)
        return pd.concat([pd.DataFrame({"id": ids[some], "n": counts[some], "other": pd.NA}).astype("Int64"), *out])

    rows = units.join(graph, "id").select("space", "unit", "id", "copies", "links", "cells", F.posexplode("cells").alias("at", "cell"))
    cells = rows.withColumn("home", F.col("at") == 0).groupBy("space", "cell")
    return cells.applyInPandas(search, "id long, n long, other long")


def recall(units: DataFrame, counts: DataFrame, threshold: float) -> float:
    """The lowest recall of any space: the share of its links that a vector has in ``counts`` (``id, n``), on average.

    Estimated by brute force for a sample. Vectors with and without links in ``counts`` are
    drawn apart and weighted by their numbers, so rare links are audited too.
    """
    known = units.join(counts, "id", "left").select("space", "id", "unit", F.coalesce("n", F.lit(0)).alias("n"))
    linked = F.count(F.when(F.col("n") > 0, 1))
    sizes = known.groupBy("space").agg(linked.alias("_linked"), (F.count(F.lit(1)) - linked).alias("_single"))
    needed = F.coalesce(F.try_divide(SEEN_LOST * LEAST_RECALL / (1 - LEAST_RECALL) * F.col("_single"), F.col("_linked")), F.lit(float(MOST_AUDITED)))
    drawn = F.when(F.col("n") > 0, F.try_divide(F.lit(AUDITED), "_linked")).otherwise(F.try_divide(F.least(F.greatest(needed, F.lit(AUDITED)), F.lit(MOST_AUDITED)), "_single"))
    slices = F.ceil((F.col("_linked") + F.col("_single")) / SLICE)
    draw = F.pmod(F.xxhash64(F.lit("audit"), "id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    chosen = known.join(sizes, "space").withColumn("share", F.least(drawn, F.lit(1.0))).where(draw < F.col("share"))
    asked = written(chosen.select("space", "id", "unit", "n", "share", slices.alias("slices")), "audited-vectors")
    spread = asked.select("space", "id", "unit", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    dealt = units.join(sizes, "space").select("space", F.pmod(F.xxhash64("id"), slices).alias("slice"), "id", "unit", "copies")

    def compare(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        true = np.zeros(len(own), np.int64)
        if len(own) and len(others):
            vectors, ids, copies = _matrix(others["unit"]), others["id"].to_numpy(), others["copies"].to_numpy()
            for at in range(0, len(own), BLOCK):
                part = own.iloc[at : at + BLOCK]
                near = (_matrix(part["unit"]) @ vectors.T >= threshold) & (part["id"].to_numpy()[:, None] != ids)
                true[at : at + BLOCK] = near @ copies
        return pd.DataFrame({"id": own["id"], "true": true})

    pairs = spread.groupBy("space", "slice").cogroup(dealt.groupBy("space", "slice")).applyInPandas(compare, "id long, true long")
    true = pairs.groupBy("id").agg(F.sum("true").alias("true")).where(F.col("true") > 0)
    found = F.sum(F.least("n", "true") / F.col("true") / F.col("share")) / F.sum(1 / F.col("share"))
    return asked.join(true, "id").groupBy("space").agg(found.alias("recall")).agg(F.coalesce(F.min("recall"), F.lit(1.0))).first()[0]


def linked_vectors(vectors: DataFrame, threshold: float = THRESHOLD, probes: int = PROBES) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors are linked if their labels are equal and their cosine is at least ``threshold``.
    A null label, and a vector that is null, zero or holds a null or non-finite component,
    links with nothing. Exact copies are searched for once and link with each other.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    units = written(distinct_vectors(rows), "distinct-vectors")
    centres = sampled_centres(units)
    most = max(map(len, centres.values()), default=1)
    graph, exhaustive = None, False
    while True:
        cells = written(placed(units, centres, probes), "vector-cells")
        if graph is None:
            shards = cells.select("space", "id", "unit", F.explode(F.slice("cells", 1, OVERLAP)).alias("cell"))
            graph = written(neighbour_graph(shards), "neighbour-graph")
        found = written(searched(cells, graph, threshold, exhaustive), "vector-links")
        counts = found.where("n IS NOT NULL").groupBy("id").agg(F.sum("n").alias("n"))
        if exhaustive or recall(units, counts, threshold) >= LEAST_RECALL:
            break
        exhaustive = probes >= most
        probes *= 4
    joined = components(found.where("other IS NOT NULL"), "id", "other")
    # An id stands for all copies of its vector.
    classes = units.select("id", "copies").join(counts, "id", "left").join(joined, F.col("id") == F.col("node"), "left")
    copies = rows.groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("id")).join(classes, "id")
    known = copies.select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("_links"), F.coalesce("component", "id").alias("_component"))
    every = rows.join(known, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
    component = F.coalesce("_component", F.col("vec_id").cast("long"))
    return every.select("vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
