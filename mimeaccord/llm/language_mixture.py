"""Languages of a text as a mixture, inferred by expectation-maximisation.

Every language is a distribution over hashed letter trigrams, learned from labelled
documents. A text's trigrams are taken as drawn from a mixture of languages:
expectation-maximisation finds the proportions, and a language joins the mixture only if
the likelihood it adds outweighs a penalty, so noise does not bring in languages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimeaccord.llm.common import BLOCK_BYTES, bounded_sample, held_out, map_batches

BUCKETS = 1 << 14
# Labelled documents per language that the trigram distributions are learned from (about).
TRAIN_DOCS = 2000
UNKNOWN = "und"
ROUNDS = 25
# Neighbouring trigrams share letters, so a text says about a third of what their number suggests.
OVERLAP = 3

# ASCII letters in lower case, bytes of other scripts as they are, all else a space.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def trigram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of the letter trigrams of the whole ``text``, read in blocks."""
    data = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), BLOCK_BYTES):
        part = np.frombuffer(b" " * (not at) + data[max(0, at - 2) : at + BLOCK_BYTES] + b" " * (at + BLOCK_BYTES >= len(data)), np.uint8).astype(np.uint32)
        codes = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        codes = codes[(codes & 0xFFFF) != 0x2020]
        counts += np.bincount((codes * np.uint32(2654435761)) >> np.uint32(18), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """``chances[i]`` is the trigram distribution of ``languages[i]``."""

    languages: list[str]
    chances: np.ndarray

    def mixture(self, text: str | None) -> dict[str, float]:
        """The proportion of each language found in ``text``; empty for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return {}
        counts = trigram_counts(text)
        used = np.flatnonzero(counts)
        if not len(used):
            return {}
        n, p = counts[used] / OVERLAP, self.chances[:, used]
        chosen = [int(np.argmax(np.log(p) @ n))]
        weights, mixed = np.ones(1), p[chosen[0]]
        likelihood, penalty = float(n @ np.log(mixed)), 0.5 * math.log(n.sum() + 1) + math.log(len(self.languages) + 1)
        while len(chosen) < len(self.languages):
            # The likelihood is concave in the proportions, so its slope bounds what a language can add.
            slopes = p @ (n / mixed) - n.sum()
            slopes[chosen] = -np.inf
            best = int(np.argmax(slopes))
            if slopes[best] <= penalty:
                break
            tried = [*chosen, best]
            share = self._proportions(n, p[tried], np.append(weights * 0.9, 0.1))
            grown = float(n @ np.log(share @ p[tried]))
            if grown - likelihood <= penalty:
                break
            chosen, weights, mixed, likelihood = tried, share, share @ p[tried], grown
        return {self.languages[i]: float(w) for i, w in zip(chosen, weights)}

    @staticmethod
    def _proportions(n: np.ndarray, p: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Proportions of the distributions ``p`` by expectation-maximisation from ``weights``."""
        for _ in range(ROUNDS):
            moved = weights * (p @ (n / (weights @ p))) / n.sum()
            if np.abs(moved - weights).max() < 1e-3:
                return moved
            weights = moved
        return weights


def train(docs: DataFrame, per_language: int = TRAIN_DOCS) -> LanguageModel:
    """Distributions from about ``per_language`` documents of every non-null ``lang`` outside the held-out fifth."""
    known = docs.select(F.col("doc_id").alias("_id"), "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("_id"))
    drawn = bounded_sample(known, "lang", "_id", per_language)

    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        sums: dict[str, np.ndarray] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[lang] = sums.get(lang, 0) + trigram_counts(text.as_py())
        filled = {lang: np.flatnonzero(c) for lang, c in sums.items()}
        names = [lang for lang, at in filled.items() for _ in range(len(at))]
        at = np.concatenate(list(filled.values())) if filled else np.zeros(0, np.int64)
        n = np.concatenate([sums[lang][i] for lang, i in filled.items()]) if filled else at
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(at), pa.array(n)], ["lang", "bucket", "n"])

    counts = map_batches(drawn.select("lang", "text"), counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[[languages.index(x) for x in found["lang"]], found["bucket"].to_numpy(np.int64)] += found["n"].to_numpy(float)
    return LanguageModel(languages, table / table.sum(1, keepdims=True))


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, languages`` for every row of ``docs``.

    ``lang_pred`` is the language with the largest proportion, ``score`` that proportion
    and ``languages`` the whole mixture. A null text, or one without a letter, is
    :data:`UNKNOWN` with score 0 and an empty mixture; so is every text if no language was learned.
    """

    def judged(batch: pa.RecordBatch) -> pa.RecordBatch:
        mixtures = [model.mixture(t.as_py()) for t in batch.column(1)]
        best = [max(m, key=m.get) if m else UNKNOWN for m in mixtures]
        scores = [min(1.0, m.get(b, 0.0)) for m, b in zip(mixtures, best)]
        shares = pa.array([list(m.items()) for m in mixtures], pa.map_(pa.string(), pa.float64()))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64()), shares], ["doc_id", "lang_pred", "score", "languages"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, judged, "doc_id long, lang_pred string, score double, languages map<string, double>")
