"""Documents cut for fill-in-the-middle training, against a plain cut and an exact round trip. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

from mimeaccord.llm import fill_middle
from tests.llm.conftest import prose, table


def test_index_gives_every_place_exactly():
    rng = random.Random(3)
    for size, jump in ((0, 1), (1, 9), (5, 10_000), (3000, 90), (3000, 5_000_000)):
        places = [0]
        for _ in range(size):
            places.append(places[-1] + rng.randint(1, jump))
        for error in (0, 5, fill_middle.MAX_ERROR, 1000):
            index = fill_middle.RankIndex(places, error)
            assert [index[rank] for rank in range(len(places))] == places
            assert max(map(abs, index.residuals)) <= error + 1
    even = fill_middle.RankIndex(range(0, 80_000, 80))
    assert len(even.first) == 1


def test_texts_are_cut_as_defined_and_restored(spark, odd_docs):
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a", "bé", "\n", "\r", "<", "S>", "<P", "\U0001f600 ", "\n\n"], k=rng.randint(0, 40))) for _ in range(300)]
    texts += ["\n", "x", "one <S> two\nthree", "no end\nhere", "end\n", prose(4, 9000)]
    docs = table(spark, [(i, t, "", "") for i, t in enumerate(texts)])
    made = fill_middle.transformed(docs)
    forms = set()
    for row in made.withColumn("back", fill_middle.restored(made["output"], made["form"])).collect():
        text = texts[row["doc_id"]]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{row['doc_id']}".encode()).hexdigest()
        a, b, _, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
        want = ("plain", None, None, text)
        if text and not re.search("<[PSM]>", text):
            spm = d % 100 < 50
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
            want = ("spm" if spm else "psm", len(prefix), len(middle), output)
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == (len(lines), *want)
        assert row["back"] == text
        forms.add(row["form"])
    assert forms == {"plain", "psm", "spm"}

    odd = fill_middle.transformed(odd_docs)
    back = odd.withColumn("back", fill_middle.restored(odd["output"], odd["form"])).collect()
    assert sorted(r["back"] for r in back) == sorted(r["text"] or "" for r in odd_docs.collect())
    assert fill_middle.transformed(odd_docs.limit(0)).count() == 0
    assert {r["form"] for r in fill_middle.transformed(docs, cut_percent=0).collect()} == {"plain"}
