"""Licence notices in texts: a trained paragraph classifier, confirmed against templates.

A multinomial logistic regression over sparse word n-grams tells each paragraph's licence
family, or that it is no known notice. Notices are often wrapped, so lines are also joined
with those after them, as far as a notice can reach. The classifier is trained here on the notices below, varied and
set into ordinary paragraphs of the corpus, and on ordinary paragraphs alone; its
probabilities are calibrated on paragraphs it has not learned from. A predicted family is
confirmed only if one of its notices is really found in the paragraph.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimeaccord.llm.common import bounded_sample, map_batches

# Usual notices of each licence family, in their public wording.
NOTICES: dict[str, tuple[str, ...]] = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License, Version 2.0.",
    ),
    "apache-1.1": ("The Apache Software License, Version 1.1", "Licensed under the Apache License, Version 1.1."),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "gpl-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    "agpl-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "lgpl-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "lgpl-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD License.",
    ),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "mpl-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1",),
    "epl-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",),
    "epl-1.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",),
    "cc-by": ("Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
}
# Identifiers of the families in "SPDX-License-Identifier:" lines.
IDENTIFIERS: dict[str, str] = {
    "apache-2.0": "Apache-2.0",
    "apache-1.1": "Apache-1.1",
    "mit": "MIT",
    "isc": "ISC",
    "gpl-3.0": "GPL-3.0 GPL-3.0-only GPL-3.0-or-later",
    "gpl-2.0": "GPL-2.0 GPL-2.0-only GPL-2.0-or-later",
    "agpl-3.0": "AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later",
    "lgpl-3.0": "LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later",
    "lgpl-2.1": "LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later",
    "bsd": "BSD-2-Clause BSD-3-Clause",
    "mpl-2.0": "MPL-2.0",
    "mpl-1.1": "MPL-1.1",
    "epl-2.0": "EPL-2.0",
    "epl-1.0": "EPL-1.0",
    "cc-by": "CC-BY-4.0",
    "cc-by-sa": "CC-BY-SA-4.0",
    "cc-by-nc": "CC-BY-NC-4.0",
}
for _family, _names in IDENTIFIERS.items():
    NOTICES[_family] += tuple(f"SPDX-License-Identifier: {name}" for name in _names.split())

UNKNOWN = "unknown"
# Documents that ordinary text for training comes from, and paragraphs drawn from them (about).
TRAIN_DOCS = 300
TRAIN_PARAGRAPHS = 2000
VARIANTS = 60
# Words of a notice, in order, that must stand in a paragraph to confirm it.
MATCHED = 0.8
FEWEST_PHRASES = 2
# N-grams of a notice that each further line must bring to be counted as part of it.
LINE_GRAMS = 2
_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _grams(words: list[str]) -> set[str]:
    """One, two and three words in a row."""
    return {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


# Words of the longest notice.
LONGEST = max(len(_words(n)) for notices in NOTICES.values() for n in notices)


def _versions(words: list[str]) -> set[str]:
    """The places where a notice names a version, each with the word before it."""
    return {f"{a} {b}" for a, b in zip(words, words[1:]) if any(c.isdigit() for c in b)}


@dataclass
class LicenceModel:
    """``weights`` has a row per n-gram of ``index`` and a column per family, :data:`UNKNOWN` last."""

    families: list[str]
    index: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def __post_init__(self) -> None:
        self.first = frozenset(g for g in self.index if " " not in g)
        self.templates = {f: [(_grams(_words(n)), _versions(_words(n))) for n in notices] for f, notices in NOTICES.items()}
        # Notices of two words, which hold one phrase only.
        self.short = frozenset(" ".join(_words(n)) for notices in NOTICES.values() for n in notices if len(_words(n)) == 2)

    def _worth_a_look(self, known: set[str]) -> bool:
        return sum(" " in g for g in known) >= FEWEST_PHRASES or not self.short.isdisjoint(known)

    def _match(self, family: str, known: set[str]) -> tuple[float, int]:
        """The largest share of one of the family's notices in ``known``, its version included, and the notice's length."""
        return max((len(grams & known) / len(grams) if versions <= known else 0.0, len(grams)) for grams, versions in self.templates[family])

    def known(self, words: list[str]) -> set[str]:
        """The paragraph's n-grams that the classifier knows; all their words are known ones."""
        found: set[str] = set()
        run: list[str] = []
        for word in words:
            if word in self.first:
                run = [*run[-2:], word]
                found.update(" ".join(run[i:]) for i in range(len(run)))
            elif run:
                run = []
        return found & self.index.keys()

    def chances(self, known: set[str]) -> np.ndarray:
        scores = (self.weights[[self.index[g] for g in known]].sum(0) / max(1, len(known)) ** 0.5 + self.bias) / self.temperature
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()

    def notice(self, words: list[str]) -> tuple[str, float, float, int] | None:
        """``(family, probability, similarity, length)``, or None for ordinary text.

        ``similarity`` is the largest share of one of the family's notices that ``words``
        hold, and ``length`` that notice's number of n-grams. It is 0 if the notice's version is not
        there, or if a notice of another family is closer: licences differ in a few words only.
        """
        known = self.known(words)
        if not self._worth_a_look(known):
            return None
        chances = self.chances(known)
        best = int(np.argmax(chances))
        if self.families[best] == UNKNOWN:
            return None
        family = self.families[best]
        share, length = self._match(family, known)
        closest = max(self._match(f, known)[0] for f in self.templates)
        return family, float(chances[best]), share if share >= closest else 0.0, length

    def notices(self, text: str) -> list[tuple[int, str, float, float]]:
        """``(line, family, probability, similarity)`` of each notice in ``text``, by its first line.

        A notice stands on one line or runs over several without an empty one between. Of
        overlapping stretches of lines, the one that holds most of a notice counts.
        """
        lines = [_words(line) if line.strip() else None for line in text.split("\n")]
        found = []
        for first, words in enumerate(lines):
            if words and (notice := self.notice(words)):
                found.append((-notice[2], first, first, notice))
            # What a notice that begins on this line and goes on after it can reach.
            reach, ends = (words or [])[1 - LONGEST :], []
            begun = len(reach)
            for more in lines[first + 1 :] if reach else ():
                if more is None or len(reach) - begun >= LONGEST - 1:
                    break
                reach = reach + more[: LONGEST - 1 - len(reach) + begun]
                ends.append(len(reach))
            if ends and self._worth_a_look(self.known(reach)):
                for further, end in enumerate(ends, 1):
                    if notice := self.notice(reach[:end]):
                        found.append((further * LINE_GRAMS / notice[3] - notice[2], first, first + further, notice))
        kept: list[tuple[int, int, tuple[str, float, float, int]]] = []
        for _, first, last, notice in sorted(found, key=lambda x: (x[0], x[2] - x[1], x[1])):
            # Notices of two families may share a line, where one ends and the other begins.
            if all(last < a or b < first or (notice[0] != other[0] and min(notice[2], other[2]) >= MATCHED and (first < a) == (last < b) and first != a and last != b) for a, b, other in kept):
                kept.append((first, last, notice))
        return sorted((first, *notice[:3]) for first, _, notice in kept)


def _examples(ordinary: list[str], rng: np.random.Generator) -> list[tuple[list[str], str]]:
    """Labelled paragraphs: notices with words dropped and ordinary words around them, and ordinary ones."""
    plain = [_words(p) for p in ordinary] or [[]]
    made = [(w, UNKNOWN) for w in plain]
    for family, notices in NOTICES.items():
        for notice in notices:
            for i in range(VARIANTS):
                words = _words(notice)
                if i and len(words) > 6:
                    words = [w for w in words if rng.random() > 0.05]
                around = plain[rng.integers(len(plain))][: int(rng.integers(0, 40))] if i % 3 else []
                cut = int(rng.integers(0, len(around) + 1))
                made.append((around[:cut] + words + around[cut:], family))
    return made


def fit(ordinary: list[str], epochs: int = 60, rate: float = 2.0, decay: float = 1e-4) -> LicenceModel:
    """A classifier trained on the notices and ``ordinary`` paragraphs; a fifth of all calibrates it."""
    rng = np.random.default_rng(3)
    examples = _examples(ordinary, rng)
    notice_grams = set().union(*(_grams(_words(n)) for notices in NOTICES.values() for n in notices))
    seen = Counter(g for words, _ in examples for g in _grams(words) & notice_grams)
    families = [*NOTICES, UNKNOWN]
    model = LicenceModel(families, {g: i for i, g in enumerate(sorted(seen))}, np.zeros((len(seen), len(families))), np.zeros(len(families)))
    rows = np.zeros((len(examples), len(seen)), np.float32)
    for i, (words, _) in enumerate(examples):
        at = [model.index[g] for g in _grams(words) if g in model.index]
        rows[i, at] = 1 / max(1, len(at)) ** 0.5
    labels = np.eye(len(families))[[families.index(f) for _, f in examples]]
    held = rng.random(len(examples)) < 0.2
    x, y = rows[~held], labels[~held]
    for _ in range(epochs * 5):
        scores = x @ model.weights + model.bias
        chances = np.exp(scores - scores.max(1, keepdims=True))
        wrong = chances / chances.sum(1, keepdims=True) - y
        model.weights -= rate * (10 * x.T @ wrong / len(x) + decay * model.weights)
        model.bias -= rate * wrong.mean(0)

    def loss(temperature: float) -> float:
        scores = (rows[held] @ model.weights + model.bias) / temperature
        top = scores.max(1, keepdims=True)
        return float((np.log(np.exp(scores - top).sum(1)) + top[:, 0] - (scores * labels[held]).sum(1)).mean())

    model.temperature = min(np.geomspace(0.2, 5, 25), key=loss) if held.any() else 1.0
    return model


def train(docs: DataFrame, sample: int = TRAIN_DOCS) -> LicenceModel:
    """A classifier whose ordinary text comes from about ``sample`` documents without the word "license"."""
    drawn = bounded_sample(docs.select("doc_id", "text", F.lit(1).alias("_all")).where("text IS NOT NULL"), "_all", "doc_id", sample)
    plain = drawn.where(~F.col("text").rlike("(?i)licen[cs]e|copyright"))
    paragraphs = plain.select(F.explode(F.split("text", "\n")).alias("p"), F.lit(1).alias("_all")).where("length(p) > 0")
    rows = bounded_sample(paragraphs, "_all", "p", TRAIN_PARAGRAPHS).select("p").orderBy("p").collect()
    return fit([r["p"] for r in rows])


def scanned(docs: DataFrame, model: LicenceModel, matched: float = MATCHED) -> DataFrame:
    """One row per licence notice found in every whole text, also where it is wrapped over lines.

    ``doc_id, paragraph`` (the notice's first line, from 0), ``family, probability, similarity`` and ``confirmed``: whether
    at least ``matched`` of a notice's n-grams stand in its lines. Documents without a
    notice, and null or empty texts, have no row.
    """

    def found(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows += [(doc, *notice, notice[3] >= matched) for notice in model.notices(text.as_py() or "")]
        if not rows:
            return None
        types = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "paragraph", "family", "probability", "similarity", "confirmed"])

    schema = "doc_id long, paragraph long, family string, probability double, similarity double, confirmed boolean"
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), found, schema)
