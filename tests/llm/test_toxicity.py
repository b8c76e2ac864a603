"""Toxicity scores of held-out texts and misspelt words. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from mimeaccord.llm import toxicity
from tests.llm.conftest import prose, table

LABELS = "doc_id long, toxic int, score int"
# Stand-ins for insults, so that no real ones are needed.
INSULTS = ("grumblewort", "snivelbrat", "foulbucket", "dunderpate")


def text(i: int) -> str:
    words = prose(i, 40 + i % 300).split(" ")
    if i % 4 == 0:
        for k in range(3):
            words.insert(random.Random(i + k).randrange(len(words)), INSULTS[(i // 4 + k) % 4])
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    return toxicity.fit([text(i) for i in range(600)], np.array([int(i % 4 == 0) for i in range(600)]))


def test_held_out_documents_are_told_apart(spark):
    docs = table(spark, [(i, text(i), "", "") for i in range(800)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 0) for i in range(800)] + [(None, 1, 0), (3, None, 0)], LABELS)
    scores = {r["doc_id"]: r["score"] for r in toxicity.scored(docs, toxicity.train(docs, labels)).collect()}
    held = [i for i in range(800) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(held) > 100 and np.mean([(scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in held]) > 0.98


def test_unseen_misspellings_are_caught(model):
    scorer = model.scorer()
    for word in ("grumblewortt", "Snivellbrat,", "foulbuckets", "dunderrpate"):
        assert scorer.score(f"{prose(2000, 30)} you {word} {prose(2001, 30)}") > 0.5
    assert scorer.score(prose(2002, 500)) < 0.5


def test_one_insult_decides_wherever_it_stands_in_a_long_text(model):
    scorer = model.scorer()
    before, after = prose(3000, 200_000), prose(3001, 90)
    assert scorer.score(f"{before} {after}") < 0.5 < scorer.score(f"{before} {INSULTS[0]} {INSULTS[1]} {after}")


def test_scores_are_those_of_the_softmax_over_averaged_vectors(model):
    for size in (1, 3, 4, 9, 60):
        words = [w for w in prose(size, size).split() if w.strip(".")]
        means = [np.mean([model.vectors[toxicity.bucket(g)] for g in toxicity.grams(w.lower().encode())], 0) for w in words]
        width = min(toxicity.PASSAGE_WORDS, size)
        chances = []
        for i in range(size - width + 1):
            odds = np.exp(np.mean(means[i : i + width], 0) @ model.weights + model.bias)
            chances.append(odds[1] / odds.sum())
        assert model.scorer().score(" ".join(words)) == pytest.approx(max(chances), rel=1e-3, abs=1e-6)


def test_odd_rows_have_scores(spark, odd_docs):
    labels = spark.createDataFrame([(4, 1, 0), (7, 0, 0)], LABELS)
    for docs, n in ((odd_docs, 9), (odd_docs.limit(0), 0)):
        for made in (toxicity.train(docs, labels), toxicity.fit(["bad bad", "good"], np.array([1, 0]))):
            rows = toxicity.scored(docs, made).collect()
            assert len(rows) == n and all(0 <= r["score"] <= 1 for r in rows)
