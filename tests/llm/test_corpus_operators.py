"""Corpus operators against brute force, round trips and held-out accuracy. All texts are made up."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mimeaccord.llm import (
    interleave,
    language_mixture,
    licence_scan,
    line_frequency,
    packing,
    passage_quality,
    personal_data,
    secret_scan,
    simhash,
    vector_graph,
)
from mimeaccord.llm.common import text_blocks
from mimeaccord.llm.components import components
from tests.llm.conftest import prose, table

LABELS = "doc_id long, quality int, score int"


def test_every_operator_handles_odd_and_empty_tables(spark, odd_docs, tokenizer):
    labels = spark.createDataFrame([(4, 1, 0), (7, 0, 0), (None, 1, 0), (8, None, 0)], LABELS)
    for docs, n in ((odd_docs, 9), (odd_docs.limit(0), 0)):
        assert simhash.duplicate_groups(docs).count() == n
        assert interleave.interleave(docs, interleave.tempered_weights(docs)).count() == n
        languages = language_mixture.identified(docs, language_mixture.train(docs)).collect()
        assert len(languages) == n and all(r["lang_pred"] == "und" for r in languages if r["doc_id"] in (1, 2, 3, 6))
        verdicts = line_frequency.judged(docs).collect()
        assert len(verdicts) == n and not any(r["kept"] for r in verdicts if r["doc_id"] in (1, 2, 3, 6, 7, 8))
        assert personal_data.detected(docs).where("spans = ''").count() == n
        assert licence_scan.scanned(docs, licence_scan.train(docs)).count() == 0
        assert secret_scan.scan(docs).count() == 0
        scored = passage_quality.scored(docs, passage_quality.train(docs, labels))
        assert scored.count() == n and scored.columns.count("score") == 1
        packed = packing.pack(docs, tokenizer)
        assert packed.where("start = 0").count() == n
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, odd_docs, "").columns == odd_docs.columns


def test_components_match_a_search(spark):
    rng = np.random.default_rng(2)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 120, (70, 2))] + [(i, i + 1) for i in range(200, 240)] + [(300, i) for i in range(301, 340)]
    low = {x: x for link in links for x in link}
    for _ in low:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    found = components(spark.createDataFrame([*links, (None, 3), (5, None)], "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {x: c for x, c in low.items() if any(x in k and k[0] != k[1] for k in links)}


def fingerprint_by_definition(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 1])
def test_simhash_groups_match_all_pairs(spark, monkeypatch, crowded):
    """Also when every half of a fingerprint counts as crowded, and links go through common neighbours."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    base = prose(5, 400).split(" ")
    texts = [prose(i, 40) for i in range(30)] + [" ".join(base[:i] + ["zz"] + base[i:]) for i in range(0, 200, 4)] + ["", "A b", "a B", "same same same same"]
    marks = np.array([fingerprint_by_definition(t) for t in texts], np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 2
    groups = np.arange(len(texts))
    for _ in texts:
        groups = np.where(near, groups[None, :], len(texts)).min(1)
    found = {r["doc_id"]: r for r in simhash.duplicate_groups(table(spark, [(i, t, "", "") for i, t in enumerate(texts)])).collect()}
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{int(m):016x}" for m in marks]
    assert [found[i]["component_id"] for i in range(len(texts))] == groups.tolist()
    assert len(set(groups)) < len(texts) - 5


def test_text_blocks_cut_only_at_white_space():
    data = prose(3, 3000).encode() + b"x" * 5000
    pieces = list(text_blocks(data, 256))
    assert b"".join(pieces) == data and [w for p in pieces for w in p.split()] == data.split()


def test_packed_ids_are_those_of_the_texts(spark, tokenizer):
    odd = ["don't STOP  it's 42nd", "<|endoftext|> A<|EndOfText|>", "Été İx Σσς é", "", "a,b..c!? x'y"]
    texts = dict(enumerate(odd + [prose(i, 20 + 37 * i) for i in range(40)] + [prose(99, 9000)]))
    packed = packing.pack(table(spark, [(i, t, "", "") for i, t in texts.items()]), tokenizer, sequence_tokens=1024).toPandas()
    encoder = Tokenizer.from_file(tokenizer)
    ids = {i: np.array([*encoder.encode(t, add_special_tokens=False).ids, 2], "<u4") for i, t in texts.items()}
    assert packed["length"].sum() == sum(map(len, ids.values()))
    assert all(zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in packed.itertuples())
    ordered = packed.sort_values(["sequence_id", "offset"])
    sums = ordered.groupby("sequence_id")["length"]
    assert (ordered["offset"] == sums.cumsum() - ordered["length"]).all() and sums.sum().max() <= 1024


def test_pack_plan_places_every_length_and_wastes_little():
    rng = np.random.default_rng(4)
    lengths = Counter(np.minimum(4096, rng.lognormal(6, 1, 50_000).astype(int) + 1).tolist())
    plan = packing.plan_packs(lengths, 4096)
    placed = Counter()
    for count, pattern in plan:
        assert sum(pattern) <= 4096
        for length in pattern:
            placed[length] += count
    assert placed == lengths
    assert sum(k * n for k, n in lengths.items()) > 0.98 * 4096 * sum(count for count, _ in plan)


def test_every_slot_keeps_each_source_within_a_block_of_its_share():
    weights = {"a": 0.613, "b": 0.27, "c": 0.1, None: 0.017}
    blocks = interleave.blocks_per_period(weights, 1000)
    assert blocks == {"a": 613, "b": 270, "c": 100, None: 17}
    done = Counter()
    for source, block, slot in interleave.fair_slots(blocks, 1000):
        assert block == done[source]
        done[source] += 1
        assert all(abs(done[k] - n * (slot + 1) / 1000) < 1 for k, n in blocks.items())


def test_shares_stay_exact_over_a_long_mix():
    weights = {"a": 0.6004, "b": 0.3994, "c": 0.0002}
    stored = {k: round(w * 50_000) for k, w in weights.items()}
    done = Counter()
    for leg in interleave.legs(weights, stored):
        for source, _, place in leg.placed(0, leg.slots):
            done[source] += 1
            at = sum(stored.values()) - sum(leg.left.values()) + place + 1
            assert all(abs(done[k] - w * at) < 1.001 for k, w in weights.items())
    assert done == stored


def test_more_sources_than_a_thousand_are_mixed(spark):
    docs = table(spark, [(i, "x", "", f"s{i % 1500}" if i % 2 else None) for i in range(6000)])
    rows = interleave.interleave(docs, interleave.tempered_weights(docs), block_docs=1).orderBy("position").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(6000)) and [r["slot"] for r in rows] == list(range(6000))


def test_interleaving_orders_all_documents(spark):
    docs = table(spark, [(i, "x", "", "big" if i % 4 else "small") for i in range(4000)])
    rows = interleave.interleave(docs, {"big": 0.5, "small": 0.5}, block_docs=10, period=10).orderBy("position").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(4000)) and len({r["position"] for r in rows}) == 4000
    assert Counter(r["source"] for r in rows[:1000]) == {"big": 500, "small": 500}


def test_packed_sequences_keep_the_mix(spark, tokenizer, tmp_path):
    """Every stretch of sequences has the sources in equal shares, and no piece is lost."""
    docs = table(spark, [(i, prose(i, 40), "", "big" if i % 4 else "small") for i in range(1600)] + [(None, None, None, "big")])
    mix = interleave.interleave(docs, {"big": 0.5, "small": 0.5}, block_docs=10, period=10)
    interleave.in_mixed_order(docs, mix).write.parquet(f"{tmp_path}/mixed")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    packed = packing.pack_in_order(stored, interleave.stored_stretch(100), tokenizer, sequence_tokens=512).toPandas()
    whole = packing.pack(docs, tokenizer, sequence_tokens=512).toPandas()
    key = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    assert packed[key].sort_values(key, ignore_index=True).equals(whole[key].sort_values(key, ignore_index=True))
    ordered = packed.sort_values(["sequence_id", "offset"])
    sums = ordered.groupby("sequence_id")["length"]
    assert (ordered["offset"] == sums.cumsum() - ordered["length"]).all() and sums.sum().max() <= 512
    first = ordered["doc_id"].drop_duplicates().head(700)
    assert 0.45 < (first % 4 == 0).mean() < 0.55


def test_languages_of_held_out_texts_and_mixtures(spark):
    sounds = {"xx": "ba lo mi tur ken", "yy": "sch ung ver ein ach", "zz": "ción os que ar ta"}
    rows = [(i, prose(i, 80, s), lang, "") for i, (lang, s) in enumerate(list(sounds.items()) * 60)]
    docs = table(spark, rows)
    model = language_mixture.train(docs)
    found = {r["doc_id"]: r["lang_pred"] for r in language_mixture.identified(docs, model).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows)
    mixed = model.mixture(prose(1, 300, sounds["xx"]) + "\n" + prose(2, 100, sounds["yy"]))
    assert set(mixed) == {"xx", "yy"} and mixed["xx"] > mixed["yy"] > 0.1
    assert set(model.mixture(prose(7, 300, sounds["zz"]))) == {"zz"}


def test_text_counts_match_their_definition(spark):
    texts = ["a b c d e x a b c d e", "a a a a a a a a", "one # two\n\nx y\nx y \nx y\n | ", "", prose(1, 50) + "\n" + prose(1, 20), "a b c d e f a b c d e f a b c d"]
    found = {r["doc_id"]: r for r in line_frequency.text_counts(table(spark, [(i, t, "", "") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


@pytest.mark.parametrize("small", [True, False])
def test_boilerplate_depletes_documents(spark, monkeypatch, small):
    """With the common lines broadcast, and dealt to salted parts."""
    if not small:
        monkeypatch.setattr(line_frequency, "sized_lookup", lambda table: (table, False))
    menu = "Home  About us Contact 2024 and all the other pages of this site"
    rows = [(i, f"{menu.replace('2024', str(i))}\n{prose(i, 60 if i % 2 else 3)}", "", "s") for i in range(60)]
    solid = {i: ["".join(line.split()) for line in text.split("\n")] for i, text, _, _ in rows}
    found = {r["doc_id"]: r for r in line_frequency.judged(table(spark, rows)).collect()}
    assert {i: r["removed_chars"] for i, r in found.items()} == {i: len(lines[0]) for i, lines in solid.items()}
    # Kept with 30 % or more of the characters outside the menu.
    kept = {i: sum(map(len, lines[1:])) >= 0.3 * sum(map(len, lines)) for i, lines in solid.items()}
    assert {i: r["kept"] for i, r in found.items()} == kept
    assert all(kept[i] for i in range(1, 60, 2)) and sum(kept.values()) < 40
    lines = F.array(F.xxhash64(F.lit("home about us contact and all the other pages of this site")))
    left = table(spark, rows[:1]).select(line_frequency.without_common_lines(F.col("text"), lines)).first()[0]
    assert left == prose(0, 3)


def test_boilerplate_of_a_large_host_is_found_as_in_a_small_one(spark):
    rows = [(i, "Share this page" if i % 60 == 0 else prose(i, 12), "", "large") for i in range(1800)]
    rows += [(2000 + i, "Share this page" if i < 30 else prose(i, 5), "", "small") for i in range(60)]
    found = line_frequency.judged(table(spark, rows)).where("removed_chars > 0").collect()
    assert {r["doc_id"] for r in found} == {*range(0, 1800, 60), *range(2000, 2030)}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([centres[i % 40] + rng.normal(scale=0.12, size=16) for i in range(600)]).reshape(600, 16)
    vectors[::50] = vectors[0]
    labels = [None if i % 97 == 5 else int(i % 3) for i in range(600)]
    rows = [(i, v.tolist(), label, 0) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(700, None, 1, 0), (701, [0.0] * 16, 1, 0), (702, [float("nan")] * 16, 1, 0), (703, [None] * 16, 1, 0), (704, [1.0], 1, 0)]
    table_ = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, id int")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    near = (units @ units.T >= 0.93) & same & ~np.eye(600, dtype=bool)
    found = {r["vec_id"]: r for r in vector_graph.linked_vectors(table_).collect()}
    links = np.array([found[i]["n_links"] for i in range(600)])
    assert near.sum() > 1000 and links.sum() >= 0.99 * near.sum() and (links <= near.sum(1)).all()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(700, 705))
    assert vector_graph.linked_vectors(table_.limit(0)).count() == 0


def test_secrets_are_told_from_numbers_and_masked(spark):
    def hex_(i):
        return xxhash.xxh128_hexdigest(str(i))

    texts = [f'{prose(i, 9)} api_key = "{hex_(i)}" {prose(i, 5)}' if i % 2 else f"{prose(i, 9)} order {10**17 + i * 7919} {prose(i, 5)}" for i in range(80)]
    docs = table(spark, [(i, t, "", "src/app") for i, t in enumerate(texts)])
    found = secret_scan.scan(docs)
    assert {r["doc_id"]: r["is_secret"] for r in found.collect()} == {i: bool(i % 2) for i in range(80)}
    masked = {r["doc_id"]: r["text"] for r in secret_scan.masked(docs, found).collect()}
    assert masked == {i: t.replace(hex_(i), secret_scan.MASK) for i, t in enumerate(texts)}


def test_lost_vector_links_are_noticed_and_found(spark, monkeypatch):
    """Small groups count beside a dense one, and a search that finds nothing is not the last."""
    rng = np.random.default_rng(9)
    singles = rng.normal(size=(150, 32))
    dense = rng.normal(size=32) + rng.normal(scale=0.05, size=(100, 32))
    vectors = np.concatenate([dense, singles, singles + rng.normal(scale=0.05, size=singles.shape)])
    table_ = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (units @ units.T >= 0.93).sum(1) - 1
    counts = spark.createDataFrame([(i, int(n)) for i, n in enumerate(true)], "id long, n long")
    distinct = vector_graph.distinct_vectors(table_)
    assert vector_graph.recall(distinct, counts, 0.93) == 1
    assert vector_graph.recall(distinct, counts.where("id < 100"), 0.93) < 0.5
    search = vector_graph.searched
    monkeypatch.setattr(vector_graph, "searched", lambda *a: search(*a) if a[-1] is True else search(*a).limit(0))
    found = {r["vec_id"]: r["n_links"] for r in vector_graph.linked_vectors(table_).collect()}
    assert [found[i] for i in range(len(vectors))] == true.tolist()


def test_short_passwords_and_lone_tokens_are_masked(spark):
    """All passwords and tokens are made up for the test."""
    secrets = {
        0: ('password = "{}"', "correcthorsebattery"), 1: ("db_password: {}", "hunter2hunte"), 2: ('"passwd": "{}", "x": 1', "two words; & more"),
        3: ("we left {} in the notes", "AKIA" + "QWERTYUIOPASDFGH"), 4: ("Authorization: Bearer {}", "abcdefghij"), 5: ("and {} again", "ghp_" + "aB3" * 12),
    }
    plain = {6: "password = read_password(path)", 7: "author: Jane", 8: "tokenizer = words", 9: "order 123456789012345678"}
    texts = {i + 10 * k: f"{prose(i + 10 * k, 9)} {form.format(value)}" for k in range(20) for i, (form, value) in secrets.items()}
    texts |= {i + 10 * k: f"{prose(i + 10 * k, 9)} {text}" for k in range(20) for i, text in plain.items()}
    docs = table(spark, [(i, t, "", "src/app") for i, t in texts.items()])
    masked = {r["doc_id"]: r["text"] for r in secret_scan.masked(docs, secret_scan.scan(docs)).collect()}
    assert masked == {i: t.replace(secrets[i % 10][1], secret_scan.MASK) if i % 10 in secrets else t for i, t in texts.items()}


def test_licence_notices_are_found_among_prose(spark):
    notices = {"mit": "Released under the MIT License.", "gpl-3.0": "This work is licensed under the GNU General Public License, version 3."}
    rows = [(1, prose(1, 60), "", ""), (2, prose(2, 30) + "\n" + notices["mit"], "", ""), (3, f"{prose(3, 8)} {notices['gpl-3.0']} {prose(4, 8)}", "", "")]
    rows += [(4, "The terms of the contract are the subject of this work, and the use of the source is free.", "", "")]
    docs = table(spark, rows)
    found = licence_scan.scanned(docs, licence_scan.train(docs)).where("confirmed").collect()
    assert {(r["doc_id"], r["family"]) for r in found} == {(2, "mit"), (3, "gpl-3.0")}


def test_wrapped_licence_notices_are_confirmed():
    model = licence_scan.fit([prose(i, 12) for i in range(200)])
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    for family, first, text in (("mit", 0, mit), ("gpl-3.0", 1, gpl), ("bsd", 0, bsd)):
        for before in ("", prose(1, 36) + "\n", prose(2, 24) + "\n\n"):
            found = [(line, name) for line, name, _, share in model.notices(f"{before}{text}\n{prose(3, 24)}") if share >= licence_scan.MATCHED]
            assert found == [(before.count("\n") + first, family)]
    both = model.notices("Released under the MIT License.\nLicensed under the Apache License, Version 2.0.")
    assert [(line, name) for line, name, *_ in both] == [(0, "mit"), (1, "apache-2.0")]


def test_quality_of_held_out_documents(spark):
    def text(i):
        return prose(i, 200) if i % 3 else prose(i, 150) + "\n" + "### %% BUY!! | " * 60

    docs = table(spark, [(i, text(i), "", "") for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(400)], LABELS)
    scores = {r["doc_id"]: r["score"] for r in passage_quality.scored(docs, passage_quality.train(docs, labels)).collect()}
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(held) > 50 and np.mean([(scores[i] >= 0.3) == (i % 3 > 0) for i in held]) > 0.97


def test_quality_gradient_matches_finite_differences():
    bags = [passage_quality.encode(prose(i, 300 * (i + 1))) for i in range(3)]
    rows, starts, labels = np.concatenate(bags).astype(float), np.cumsum([0, *map(len, bags[:-1])]), np.array([1.0, 0.0, 1.0])
    model = passage_quality.AttentionModel.untrained(rows)

    def loss():
        p = model.forward(rows, starts)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in model.gradient(rows, starts, labels).items():
        at = tuple(0 for _ in slope.shape)
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(slope[at], abs=1e-6)
        model.weights[name][at] += 1e-5


@pytest.mark.parametrize(
    ("text", "kind", "span"),
    [
        ("mail jane.d (at) example (dot) org now", "email", "jane.d (at) example (dot) org"),
        ("x jane at mail dot example dot com y", "email", "jane at mail dot example dot com"),
        ("write to jane at example.com", "email", "jane at example.com"),
        ("card 4111  1111  1111  1111 here", "card", "4111  1111  1111  1111"),
        ("call +49 five five five one two three four now", "phone", "+49 five five five one two three four"),
        ("аdmin@еxample.com", "email", "аdmin@еxample.com"),
        ("１２７.0.0.1", "ip", "１２７.0.0.1"),
        ("4111111111111111 5500005555555559", "card", "4111111111111111"),
    ],
)
def test_disguised_data_is_mapped_back(text, kind, span):
    found = personal_data.disguised_spans(text, personal_data.written_spans(text))
    assert span in [text[a:b] for a, b in found[kind]]


def test_the_quick_test_covers_every_disguise():
    """In random texts made of the pieces that disguises consist of."""
    rng = np.random.default_rng(8)
    pieces = ["at", "AT", "dot", "@", ".", "(", ")", "[", "]", " ", " ", " ", "\n", "-", "one", "Oh", "7", "42", "jane", "example.com", "org", "а"]
    disguised = 0
    for _ in range(20_000):
        text = "".join(rng.choice(pieces, 12))
        if personal_data._DISGUISES.search(text):
            disguised += 1
            assert personal_data._HINT.search(text) or personal_data._HINT_ALIKE.search(text), text
    assert disguised > 5000


def test_prose_has_no_personal_data():
    text = "Look at the dot on it. One or two of three things, at most. " + prose(3, 400)
    known = personal_data.written_spans(text)
    assert not any(known.values()) and not any(personal_data.disguised_spans(text, known).values())


def test_written_spans_match_the_plain_patterns():
    text = "a@b.c@d.e x@y..z a.b@c.d.e 1.2.3.4.5 999.1.1.1 01.02.03.004 +1 (22) 333-4444 5 4111 1111 1111 1111, 4111-1111-1111-1112 +12 ++1 23 456 789 @a.b"
    found = personal_data.written_spans(text)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    assert found["email"] == [m.span() for m in email.finditer(text)]
    assert found["ip"] == [m.span() for m in ip.finditer(text) if all(int(x) < 256 for x in m[0].split("."))]
