"""Document quality by attention over passages.

A document is a bag of passages of which only the whole bag carries a label. Each passage
is encoded from its characters and words; a gated attention network, trained here from
document labels, weighs the passages, and the weighted sum gives the document's score. One
junk passage can so decide about a long document, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mimeaccord.llm.common import bounded_sample, held_out, map_batches

PASSAGE_BYTES = 1000
# Labelled documents the network is fitted on, at most (about).
TRAIN_DOCS = 5000
# A document scoring at least this is taken as good.
THRESHOLD = 0.3
HIDDEN = 16
# Passages encoded and scored in one go.
GROUP = 8192

# Characters counted one by one; letters, digits and white space are counted as classes.
MARKS = b".,;:!?#*$%&|<>@/\\=_-+~^\"'()[]{}"
_UPPER, _LOWER, _DIGIT, _SPACE, _WIDE, _OTHER = range(len(MARKS), len(MARKS) + 6)
CLASSES = len(MARKS) + 6
FEATURES = CLASSES + 6


def _class_table() -> np.ndarray:
    table = np.full(256, _OTHER, np.uint8)
    table[128:] = _WIDE
    for first, last, kind in ((b"A", b"Z", _UPPER), (b"a", b"z", _LOWER), (b"0", b"9", _DIGIT)):
        table[first[0] : last[0] + 1] = kind
    table[list(b" \t\n\r\x0b\x0c")] = _SPACE
    table[list(MARKS)] = np.arange(len(MARKS))
    return table


_TABLE = _class_table()


def encode(text: str | None) -> np.ndarray:
    """One feature row per passage of the whole ``text``; an empty or null text is one empty passage."""
    data = (text or "").encode("utf-8", "replace")
    rows = np.zeros((max(1, -(-len(data) // PASSAGE_BYTES)), FEATURES), np.float32)
    for i, row in enumerate(rows):
        part = data[i * PASSAGE_BYTES : (i + 1) * PASSAGE_BYTES]
        if not part:
            continue
        kinds = _TABLE[np.frombuffer(part, np.uint8)]
        row[:CLASSES] = np.sqrt(np.bincount(kinds, minlength=CLASSES) / len(part))
        words = part.split()
        row[CLASSES] = np.mean((kinds[1:] == kinds[:-1]) & (kinds[1:] < len(MARKS))) if len(part) > 1 else 0
        row[CLASSES + 1] = len(set(words)) / max(1, len(words))
        row[CLASSES + 2] = min(len(words) / max(1, len(part)), 1)
        row[CLASSES + 3] = len(part) / PASSAGE_BYTES
        row[CLASSES + 4] = sum(map(bytes.isupper, words)) / max(1, len(words))
        row[CLASSES + 5] = 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the network; ``centre`` and ``scale`` standardise the features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rows: np.ndarray, seed: int = 7) -> AttentionModel:
        rng = np.random.default_rng(seed)
        shapes = {"W": (FEATURES, HIDDEN), "b": (HIDDEN,), "V": (HIDDEN, HIDDEN), "U": (HIDDEN, HIDDEN), "v": (HIDDEN,), "c": (HIDDEN,), "c0": (1,)}
        weights = {k: rng.normal(0, 0.3, s) if len(s) > 1 or k in "vc" else np.zeros(s) for k, s in shapes.items()}
        return cls(rows.mean(0), rows.std(0) + 0.02, weights)

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores ``p`` of the bags that begin at ``starts``, with what the gradient needs."""
        w = self.weights
        x = np.clip((rows - self.centre) / self.scale, -8, 8)
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        h = np.tanh(x @ w["W"] + w["b"])
        t, g = np.tanh(h @ w["V"]), _sigmoid(h @ w["U"])
        e = (t * g) @ w["v"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["c"] + w["c0"])}

    def gradient(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss of the bags."""
        w, f = self.weights, self.forward(rows, starts)
        d = (f["p"] - labels) / len(labels)
        dz = (d[:, None] * w["c"])[f["bag"]]
        pull = (dz * f["h"]).sum(1)
        de = f["a"] * (pull - np.add.reduceat(f["a"] * pull, starts)[f["bag"]])
        dt = de[:, None] * w["v"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * w["v"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["V"].T + dg @ w["U"].T) * (1 - f["h"] ** 2)
        return {
            "W": f["x"].T @ dh, "b": dh.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg,
            "v": (f["t"] * f["g"]).T @ de, "c": f["z"].T @ d, "c0": d.sum(keepdims=True),
        }

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """A score in [0, 1] for each whole text."""
        out: list[np.ndarray] = []
        for rows, starts in _grouped(texts):
            out.append(self.forward(rows, starts)["p"])
        return np.concatenate(out) if out else np.zeros(0)


def _grouped(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    bags: list[np.ndarray] = []
    held = 0
    for i, text in enumerate(texts):
        bags.append(encode(text))
        held += len(bags[-1])
        if held >= GROUP or i == len(texts) - 1:
            yield np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])
            bags, held = [], 0


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 15, batch: int = 64, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
    """A network fitted to bags of passages by Adam; the result depends on the input alone."""
    model = AttentionModel.untrained(np.concatenate(bags))
    rng, step = np.random.default_rng(11), 0
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for epoch in range(epochs):
        order, pace = rng.permutation(len(bags)), rate * (1 - epoch / epochs)
        for at in range(0, len(order), batch):
            chosen, step = order[at : at + batch], step + 1
            picked = [bags[i] for i in chosen]
            grown = model.gradient(np.concatenate(picked), np.cumsum([0, *map(len, picked[:-1])]), labels[chosen])
            for k, g in grown.items():
                g = g + decay * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model.weights[k] = model.weights[k] - pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAIN_DOCS) -> AttentionModel | None:
    """A network learned from at most about ``sample`` labelled documents outside the held-out fifth.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values are ignored).
    None if no labelled document can be learned from.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("_id"), F.col("quality").cast("int").alias("_quality"))
    known = known.where(F.col("_quality").isin(0, 1) & ~held_out("_id")).withColumn("_all", F.lit(1))
    chosen = bounded_sample(known, "_all", "_id", sample).dropDuplicates(["_id"])
    texts = docs.select(F.col("doc_id").alias("_doc"), "text").join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [encode(t.as_py()).tobytes() for t in batch.column(2)]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["id", "label", "rows"])

    found = map_batches(texts.select("_id", "_quality", "text"), encoded, "id long, label int, rows binary").collect()
    found.sort(key=lambda r: (r["id"], r["rows"]))
    if not found:
        return None
    return fit([np.frombuffer(r["rows"], np.float32).reshape(-1, FEATURES) for r in found], np.array([r["label"] for r in found], float))


def scored(docs: DataFrame, model: AttentionModel | None, column: str = "score") -> DataFrame:
    """``docs`` with ``column``, each whole text's score; 1 where there is no model to judge by."""
    fields = [f for f in docs.schema.fields if f.name.lower() != column.lower()]
    schema = StructType([*fields, StructField(column, DoubleType())])
    kept = docs.select(*[f"`{f.name}`" for f in fields])

    def judged(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
        scores = np.ones(len(texts)) if model is None else model.scores(texts)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, column])

    return map_batches(kept, judged, schema)
