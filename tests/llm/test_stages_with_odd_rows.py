"""Stages of the pipeline on rows without ids, repeated rows and clashing column names. All texts and secrets are made up."""

from __future__ import annotations

import corpus_pipeline
from mimeaccord.llm import interleave, secret_scan
from tests.llm.conftest import prose, table

SECRET = "Zk3" + "qP9xW" * 5


def clashing(spark):
    rows = [(i, f"{prose(i, 12)} api_key = \"{SECRET}{i}\"" if i % 3 == 0 else prose(i, 30), "", f"s{i % 2}") for i in range(40)]
    rows += [(None, f"{prose(90, 12)} api_key = \"{SECRET}\"", "", None), (3, rows[3][1], "", "s1"), (3, f"other text, api_key = \"{SECRET}x\"", "", "s1")]
    docs = table(spark, rows)
    for name in ("_id", "_secrets", "_position", "position", "secrets", "text_hash", "row"):
        docs = docs.withColumn(name, docs["score"])
    return docs


def test_secrets_are_masked_in_every_row(spark):
    docs = clashing(spark)
    masked = secret_scan.masked(docs, secret_scan.scan(docs))
    texts = [r["text"] for r in masked.collect()]
    assert masked.columns == docs.columns and len(texts) == 43
    assert not any(SECRET in t for t in texts) and sum(secret_scan.MASK in t for t in texts) == 17


def test_stages_keep_columns_and_rows(spark):
    docs = clashing(spark)
    for name, stage in corpus_pipeline.STAGES[1:4]:
        made = stage(spark, docs, "")
        assert made.columns == docs.columns
        assert made.count() == (42 if name == "near-duplicates" else 43)


def test_sources_without_a_weight_follow_in_places_of_their_own(spark):
    docs = table(spark, [(i, "x", "", f"s{i % 1500}") for i in range(3000)])
    rows = interleave.interleave(docs, {"s1": 1.0}).collect()
    assert len({r["position"] for r in rows}) == 3000 and {r["source"] for r in sorted(rows, key=lambda r: r["position"])[:2]} == {"s1"}
