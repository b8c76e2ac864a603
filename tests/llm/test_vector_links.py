"""Links of vectors over many cells: the same from both ends, and never without a count. All vectors are random."""

from __future__ import annotations

import numpy as np
import pytest

from mimeaccord.llm import vector_graph


@pytest.mark.parametrize("probes", [1, 4])
def test_links_are_symmetric_over_many_cells(spark, monkeypatch, probes):
    """Also where some links are lost because few cells are searched."""
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 40)
    monkeypatch.setattr(vector_graph, "LEAST_RECALL", 0.0)
    rng = np.random.default_rng(21)
    groups = rng.normal(size=(500, 12))
    vectors = groups[rng.integers(0, 500, 2400)] + rng.normal(scale=0.2, size=(2400, 12))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = vector_graph.linked_vectors(table, probes=probes).toPandas().sort_values("vec_id")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & ~np.eye(2400, dtype=bool)
    links = found["n_links"].to_numpy()
    sizes = found.groupby("component_id")["vec_id"].transform("size").to_numpy()
    assert links.sum() % 2 == 0 and (links <= near.sum(1)).all()
    assert ((sizes > 1) == (links > 0)).all()
    assert links.sum() > (0.5 if probes == 1 else 0.9) * near.sum() > 1000
