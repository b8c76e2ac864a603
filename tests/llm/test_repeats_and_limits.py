"""Repeated rows, very many links and unusual tokens. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from mimeaccord.llm import line_frequency, packing
from mimeaccord.llm.components import _mark
from tests.llm.conftest import prose, table


def test_changes_are_noticed_among_very_many_links(spark):
    """More links than a sum of their hashes could hold."""
    links = spark.range(20_000_000).selectExpr("id AS a", "id + 1 AS b")
    count, hashes = links.agg(*_mark()).first()
    assert count == 20_000_000 and hashes is not None
    assert links.where("a != 5").union(spark.sql("SELECT 5L, 7L")).agg(*_mark()).first() != (count, hashes)


def test_repeated_rows_do_not_make_a_line_common(spark):
    """One document stored twenty times is still one document."""
    rows = [(i, f"Share this page\n{prose(i, 30)}", "", "s") for i in range(15)] + [(50 + i, prose(50 + i, 40), "", "s") for i in range(10)]
    rows += [(None, prose(99, 40), None, None)]
    alone = {tuple(r) for r in line_frequency.judged(table(spark, rows)).collect()}
    repeated = line_frequency.judged(table(spark, rows + rows[3:5] * 20 + rows[-2:] * 25)).collect()
    assert {tuple(r) for r in repeated} == alone and len(repeated) == len(rows) + 90
    assert all(r["removed_chars"] == 0 for r in repeated)
    # From the twentieth distinct document on, the line is common, and each row loses it once.
    more = [(100 + i, "Share this page\n" + prose(100 + i, 30), "", "s") for i in range(5)]
    found = line_frequency.judged(table(spark, rows + more + rows[3:4] * 4)).where("removed_chars > 0").collect()
    assert {r["removed_chars"] for r in found} == {len("Sharethispage")} and len(found) == 24


def test_ids_of_any_text_are_the_tokenizers(spark, tokenizer):
    rng = random.Random(7)
    pieces = ["iOS", "mRNA:", "eBPF", "a", "B", "<|", "|>", "<|endoftext|>", "x.y", "'s", "é", "ÉT", "Ω", "42", "_", "-", "!?", "\U0001f600", "İ", " ", " ", "\n", "\t"]
    texts = ["iOS and mRNA: a <| b"] + ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(2000)]
    encoder = Tokenizer.from_file(tokenizer)
    found = {r["doc_id"]: r for r in packing.pieces(table(spark, [(i, t, "", "") for i, t in enumerate(texts)]), tokenizer).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*encoder.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (found[i]["length"], found[i]["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes())), text
