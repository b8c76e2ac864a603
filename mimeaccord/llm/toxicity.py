"""Toxicity of documents, from the letters of their words.

A word's vector is the mean of vectors for the word itself and for its character n-grams,
and a passage's vector the mean over its words; a linear softmax on it tells whether the
passage is toxic. N-gram vectors and softmax are trained together, here, from labelled
documents. A misspelt insult that no document had before shares most n-grams with the known one.

Only documents have labels, and one sentence decides about a long document. So a document
scores as its worst passage does, and is trained by that passage.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimeaccord.llm.common import bounded_sample, held_out, map_batches, text_blocks

# A document scoring at least this is taken as toxic.
THRESHOLD = 0.5
# Few words, so that the harmless ones around an insult do not hide it.
PASSAGE_WORDS = 2
LENGTHS = (4,)
BUCKETS = 1 << 17
DIMENSIONS = 8
# Labelled documents learned from, at most (about) for each label, and their greatest length.
TRAIN_DOCS = 2000
TRAIN_CHARS = 20_000
# Words whose scores a Python worker remembers.
REMEMBERED = 500_000
_MARKS = string.punctuation.encode()


def grams(word: bytes) -> list[str]:
    """``word`` without the marks around it, and its character n-grams; none if it has marks only."""
    core = word.strip(_MARKS).decode("utf-8", "replace")
    if not core:
        return []
    core = f"<{core}>"
    return [core, *[core[i : i + n] for n in LENGTHS for i in range(len(core) - n + 1)]]


def bucket(gram: str) -> int:
    return crc32(gram.encode()) % BUCKETS


def _words(text: str | None):
    for block in text_blocks((text or "").lower().encode("utf-8", "replace")):
        yield block.split()


@dataclass
class SubwordModel:
    """A vector per bucket, and the softmax (``weights``, ``bias``) over the labels 0 and 1."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bucket_scores(self) -> np.ndarray:
        """What each bucket adds to the odds of label 1; averages of these are the softmax's input."""
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0])

    def scorer(self) -> Scorer:
        return _scorer(*self.odds())

    def odds(self) -> tuple[bytes, float]:
        """All that scoring needs: the buckets' scores and the bias."""
        return self.bucket_scores().astype(np.float32).tobytes(), float(self.bias[1] - self.bias[0])


class _GramScores(dict):
    def __init__(self, buckets: list[float]):
        super().__init__()
        self._buckets = buckets

    def __missing__(self, gram: str) -> float:
        self[gram] = made = self._buckets[bucket(gram)]
        return made


class Scorer(dict):
    """Scores whole texts; keeps each word's mean over its n-grams once computed."""

    def __init__(self, buckets: list[float], bias: float):
        super().__init__()
        self.grams, self.bias = _GramScores(buckets), bias

    def __missing__(self, word: bytes) -> float:
        parts = grams(word)
        self[word] = made = sum(map(self.grams.__getitem__, parts)) / len(parts) if parts else np.nan
        return made

    def score(self, text: str | None) -> float:
        """The chance that the worst passage of ``text`` is toxic, in [0, 1]."""
        worst, tail = -np.inf, np.zeros(0)
        if len(self) > REMEMBERED:
            self.clear()
            self.grams.clear()
        for words in _words(text):
            scores = np.fromiter(map(self.__getitem__, words), float, len(words))
            sums = np.cumsum(np.concatenate([[0.0], tail, scores[~np.isnan(scores)]]))
            if len(sums) > PASSAGE_WORDS:
                worst = max(worst, float((sums[PASSAGE_WORDS:] - sums[:-PASSAGE_WORDS]).max()) / PASSAGE_WORDS)
            tail = np.diff(sums[-PASSAGE_WORDS:])
        if worst == -np.inf:
            worst = float(tail.mean()) if len(tail) else 0.0
        return float(1 / (1 + np.exp(-np.clip(worst + self.bias, -30, 30))))


@lru_cache(maxsize=2)
def _scorer(buckets: bytes, bias: float) -> Scorer:
    """Kept by a Python worker from task to task, with the words it has met."""
    return Scorer(np.frombuffer(buckets, np.float32).tolist(), bias)


def _worst(scores: np.ndarray, starts: np.ndarray) -> list[slice]:
    """The highest-scoring passage of each document; documents begin at ``starts`` of ``scores``."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found = []
    for start, end in zip(starts[:-1], starts[1:]):
        size = min(PASSAGE_WORDS, end - start)
        at = start + int(np.argmax(sums[start + size : end + 1] - sums[start : end + 1 - size]))
        found.append(slice(at, at + size))
    return found


def fit(texts: list[str], labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.1, decay: float = 1e-4) -> SubwordModel:
    """A model trained on whole ``texts`` with ``labels`` 0 and 1; the result depends on these alone."""
    rng = np.random.default_rng(5)
    known: dict[bytes, int] = {}
    docs = [np.array([known.setdefault(w, len(known)) for words in _words(t) for w in words if w.strip(_MARKS)] or [known.setdefault(b"-", len(known))]) for t in texts]
    buckets = [np.array([*map(bucket, grams(w) or [""])], np.int32) for w in known]
    flat, first = np.concatenate(buckets), np.cumsum([0, *map(len, buckets[:-1])])
    sizes = np.array(list(map(len, buckets)))
    tokens, starts = np.concatenate(docs), np.cumsum([0, *map(len, docs)])

    # The first passages are those with the words that most set the toxic documents apart.
    seen = np.zeros((2, len(known)))
    for words, label in zip(docs, labels):
        seen[int(label), np.unique(words)] += 1
    shares = (seen + 0.5) / (np.bincount(labels.astype(int), minlength=2)[:, None] + 1)
    word_scores = np.log(shares[1] / shares[0]) * (seen.sum(0) > 1)

    model = SubwordModel(np.zeros((BUCKETS, DIMENSIONS)), rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2))
    squares = [np.full_like(p, 1e-6) for p in (model.vectors, model.weights, model.bias)]
    # Both labels count alike, however rare one of them is.
    weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
    for epoch in range(epochs):
        if epoch:
            word_scores = np.add.reduceat(model.bucket_scores()[flat], first) / sizes
        passages = _worst(word_scores[tokens], starts)
        order = rng.permutation(len(docs))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            words = [tokens[passages[i]] for i in chosen]
            ids = np.concatenate([buckets[w] for ws in words for w in ws])
            share = np.concatenate([np.full(sizes[w], 1 / (sizes[w] * len(ws))) for ws in words for w in ws])
            of = np.repeat(np.arange(len(chosen)), [int(sizes[ws].sum()) for ws in words])
            begins = np.searchsorted(of, np.arange(len(chosen)))
            means = np.add.reduceat(model.vectors[ids] * share[:, None], begins)
            scores = means @ model.weights + model.bias
            chances = np.exp(scores - scores.max(1, keepdims=True))
            chances /= chances.sum(1, keepdims=True)
            wrong = (chances - np.eye(2)[labels[chosen].astype(int)]) * weight[chosen, None] / len(chosen)
            touched, where = np.unique(ids, return_inverse=True)
            slope = np.zeros((len(touched), DIMENSIONS))
            np.add.at(slope, where, (wrong @ model.weights.T)[of] * share[:, None])
            for values, square, rows, grown in (
                (model.vectors, squares[0], touched, slope + decay * model.vectors[touched]),
                (model.weights, squares[1], slice(None), means.T @ wrong + decay * model.weights),
                (model.bias, squares[2], slice(None), wrong.sum(0)),
            ):
                square[rows] += grown**2
                values[rows] -= rate * grown / np.sqrt(square[rows])
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAIN_DOCS, longest: int = TRAIN_CHARS) -> SubwordModel | None:
    """A model learned from about ``sample`` documents of each label, outside the held-out fifth.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values are ignored). Documents of over
    ``longest`` characters are not learned from. None unless both labels can be learned from.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    known = known.where(F.col("_toxic").isin(0, 1) & ~held_out("_id"))
    chosen = bounded_sample(known, "_toxic", "_id", sample).groupBy("_id").agg(F.max("_toxic").alias("_toxic"))
    texts = docs.select(F.col("doc_id").alias("_doc"), F.col("text").cast("string").alias("text")).where(F.length("text") <= longest)
    found = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).groupBy("_id", "_toxic").agg(F.min("text").alias("text")).collect()
    found.sort(key=lambda r: r["_id"])
    if len({r["_toxic"] for r in found}) < 2:
        return None
    return fit([r["text"] for r in found], np.array([r["_toxic"] for r in found]))


def scored(docs: DataFrame, model: SubwordModel | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely its whole text is toxic, from 0 to 1.

    An empty or null text has the score of no evidence. Without a model every score is 0.
    """
    odds = None if model is None else model.odds()

    def judged(batch: pa.RecordBatch) -> pa.RecordBatch:
        scorer = None if odds is None else _scorer(*odds)
        scores = [scorer.score(text.as_py()) if scorer is not None else 0.0 for text in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), judged, "doc_id long, score double")
