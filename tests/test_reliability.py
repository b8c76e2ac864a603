"""Error rates, intervals, breaks and hotspots against direct calculations on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from mimeaccord.operators import disagreement, error_rates, reliability, similarity

TOOLS = ("droid", "unixfile", "tika")
VERDICTS = "path string, droid string, unixfile string, tika string"


def estimated(rows):
    """Expectation-maximisation with a weight for every file and type."""
    kinds = sorted({v for row in rows for v in row if v})
    named = np.array([[[v == k for k in kinds] for v in row] for row in rows], float)
    judged = named.sum(2) > 0
    weights, errors = named.sum(1) / judged.sum(1)[:, None], None
    while True:
        shares = weights.mean(0)
        now = np.array([(1 - (weights * named[:, j]).sum(1))[judged[:, j]].mean() for j in range(3)])
        if errors is not None and abs(now - errors).max() <= 1e-9:
            return now, [(kinds[i], p) for i, p in zip(weights.argmax(1), weights.max(1))]
        errors = now
        chance = np.where(named > 0, 1 - errors[:, None], errors[:, None] / (len(kinds) - 1))
        weights = shares * np.where(judged[:, :, None], chance, 1).prod(1)
        weights /= weights.sum(1, keepdims=True)


def test_error_rates_match_a_weight_for_every_file(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        true = rng.choice("aaabbcd")
        row = tuple(None if rng.random() < 0.1 else true if rng.random() > error else rng.choice("abcde") for error in (0.02, 0.08, 0.15))
        rows.append(row if any(row) else ("a", None, None))
    table = spark.createDataFrame([(str(i), *row) for i, row in enumerate(rows)], VERDICTS)
    rates, types = error_rates.latent_types(table)
    errors, best = estimated(rows)
    found = {r["tool"]: r for r in rates.collect()}
    assert [found[t]["error_rate"] for t in TOOLS] == pytest.approx(errors, abs=1e-7)
    assert [found[t]["files"] for t in TOOLS] == [sum(row[j] is not None for row in rows) for j in range(3)]
    assert found["droid"]["error_rate"] < found["unixfile"]["error_rate"] < found["tika"]["error_rate"]
    files = {r["path"]: r for r in error_rates.with_types(table, types).collect()}
    assert [files[str(i)]["probability"] for i in range(400)] == pytest.approx([p for _, p in best], abs=1e-6)
    assert [files[str(i)]["type"] for i in range(400)] == [kind for kind, _ in best]


def test_error_rates_of_one_type_and_of_no_files(spark):
    table = spark.createDataFrame([("x", "a", None, "a"), ("y", "a", None, None)], VERDICTS)
    rates, types = error_rates.latent_types(table)
    assert sorted(map(tuple, rates.collect())) == [("droid", 2, 0.0), ("tika", 1, 0.0)]
    assert {tuple(r) for r in error_rates.with_types(table, types).collect()} == {("x", "a", 1.0), ("y", "a", 1.0)}
    assert error_rates.latent_types(table.limit(0))[0].count() == 0


def test_standard_errors_are_those_of_all_possible_draws(spark):
    sizes = {1: (30, 25), 2: (5, 1), None: (12, 9), 4: (3, 3)}
    rows = [(f"{c}/{i}", "a", "a" if i < agree else "b", None, c) for c, (both, agree) in sizes.items() for i in range(both)]
    table = spark.createDataFrame([*rows, ("z", "a", None, "b", 1)], f"{VERDICTS}, container_id long")
    found = {r["pair"]: r for r in reliability.agreement_intervals(table).collect()}
    rates = [sum(a for _, a in draw) / sum(b for b, _ in draw) for draw in product(sizes.values(), repeat=4)]
    row = found["droid-unixfile"]
    assert (row["both_n"], row["agree_n"], row["archives"]) == (50, 38, 4)
    assert row["std_error"] == pytest.approx(np.std(rates), rel=0.1)
    assert row["high"] - row["low"] == pytest.approx(2 * 1.96 * row["std_error"])
    assert (found["droid-tika"]["std_error"], found["droid-tika"]["rate"], len(found)) == (0, 0, 2)


def score(files, agreeing):
    return sum(n * np.log(n / files) for n in (agreeing, files - agreeing) if n)


def test_periods_are_the_best_of_all_cuts():
    rng = random.Random(3)
    for case in range(60):
        days = rng.randint(1, 9)
        files = [rng.randint(1, 30) for _ in range(days)]
        agreeing = [round(n * (0.9 if i < days // 2 or case % 3 else 0.2)) if case % 2 else rng.randint(0, n) for i, n in enumerate(files)]
        best = None
        for count in range(days):
            for breaks in combinations(range(1, days), count):
                parts = list(zip((0, *breaks), (*breaks, days)))
                value = sum(score(sum(files[a:b]), sum(agreeing[a:b])) for a, b in parts) - count * np.log(sum(files))
                if best is None or value > best[0] + 1e-9:
                    best = value, [(a, b - 1) for a, b in parts]
        assert reliability.lasting_periods(np.array(files, float), np.array(agreeing, float)) == best[1]


def test_a_drop_in_agreement_is_found(spark):
    rows = [(f"2024-05-{d:02}", f"p{i}", "a", "a" if i % 10 < (9 if d < 12 else 5) else "b", None) for d in range(1, 21) for i in range(40)]
    table = spark.createDataFrame(rows, VERDICTS.replace("path", "day string, path")).withColumn("day", F.to_date("day"))
    found = reliability.agreement_breaks(table).orderBy("first_day").collect()
    assert [(str(r["first_day"]), str(r["last_day"]), r["files"], r["rate"]) for r in found] == [("2024-05-01", "2024-05-11", 440, 0.9), ("2024-05-12", "2024-05-20", 360, 0.5)]


def test_hotspots_match_a_walk_over_all_folders(spark):
    rng = random.Random(9)
    names = ["/a/b/c/x", "/a/b/y", "/a/z", "/d//e", "top", "/a/b/c/q/w/x", "r/s/t", "/"]
    rows = [(f"{rng.choice(names)}{i}", "1", rng.choice("12"), rng.choice([None, "3", "1"])) for i in range(300)]
    disputed = [p for p, *v in rows if len({x for x in v if x}) == len([x for x in v if x])]
    judged = [p for p, *_ in rows]
    for share in (0.01, 0.12, 0.3):
        want, covered = {}, set()
        folders = {p[: i + 1] for p in disputed for i, c in enumerate(p) if c == "/"}
        for folder in sorted(folders, key=lambda f: (-len(f), f)):
            own = [p for p in disputed if p.startswith(folder) and p not in covered]
            if len(own) >= share * len(disputed):
                covered.update(own)
                want[folder] = (len(own), sum(p.startswith(folder) for p in disputed), sum(p.startswith(folder) for p in judged))
        found = disagreement.folder_hotspots(spark.createDataFrame(rows, VERDICTS), least_share=share).collect()
        assert {r["folder"]: tuple(r)[1:] for r in found} == want and want
    assert disagreement.folder_hotspots(spark.createDataFrame([("/a/b", "1", "1", None)], VERDICTS)).count() == 0


def test_similar_sets_match_all_pairs(spark):
    """With an entry that nearly every set has, sets within sets, and equal sets."""
    rng = random.Random(2)
    base = [set(rng.sample(range(200), rng.randint(1, 30))) for _ in range(25)]
    sets = base + [{*rng.sample(sorted(s), max(1, int(len(s) * rng.random()))), *rng.sample(range(200), 3)} for s in base * 4] + [{7}, {7}, {7, 8}]
    sets = [s | {7} if i % 10 else s for i, s in enumerate(sets)]
    rows = [(i, str(x)) for i, s in enumerate(sets) for x in s]
    found = similarity.similar_sets(spark.createDataFrame(rows + rows[:9], "owner long, content string"), "owner", "content").collect()
    want = {(a, b): len(x & y) / len(x | y) for (a, x), (b, y) in combinations(enumerate(sets), 2) if 2 * len(x & y) > len(x | y)}
    assert {(r["a"], r["b"]): r["similarity"] for r in found} == want and len(found) == len(want) > 30
    assert Counter(r["size_a"] == len(sets[r["a"]]) and r["size_b"] == len(sets[r["b"]]) for r in found) == {True: len(found)}
