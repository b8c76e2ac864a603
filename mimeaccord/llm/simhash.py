"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint sums the hash bits of a text's word shingles. Two texts are linked when
their 64-bit fingerprints differ in at most ``max_distance`` bits. Linked pairs are found
through two tables, one per half of the fingerprint: if two fingerprints differ in at most
two bits, one of their halves differs in at most one, so every half is looked up together
with its neighbours at one bit, and each match is verified on all 64 bits.

A half that very many fingerprints share would make a match of every two of them. Those
fingerprints are linked exactly through common neighbours instead: two fingerprints differ
in at most two bits exactly when some 64-bit value is within one bit of both, so each is
linked to the smallest fingerprint around each such value, which needs 65 rows per
fingerprint whatever the size of the group.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimeaccord.llm.common import empty, map_batches, text_blocks, written
from mimeaccord.llm.components import components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Fingerprints that share a half before they are linked through common neighbours.
CROWDED = 50


def _bit_counts(hashes: list[int]) -> np.ndarray:
    octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of ``text``; 0 for a null text or one without words.

    Letters A-Z are lower-cased; words are separated by ASCII white space; a text with
    fewer words than a shingle is one shingle. Texts are read in blocks, so memory stays
    small however long they are.
    """
    digest, ones, total, tail = xxhash.xxh64_intdigest, np.zeros(64, np.int64), 0, []
    for block in text_blocks((text or "").encode("utf-8", "replace").lower()):
        words = tail + block.split()
        shingles = zip(*(islice(words, i, None) for i in range(shingle_words)))
        hashes = [digest(b" ".join(s), SEED) for s in shingles]
        if hashes:
            ones += _bit_counts(hashes)
            total += len(hashes)
            tail = words[len(words) - shingle_words + 1 :]
        else:
            tail = words
    if not total:
        if not tail:
            return 0
        ones, total = _bit_counts([digest(b" ".join(tail), SEED)]), 1
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` (the fingerprint's bits as a signed long) for every row of ``docs``."""

    def of(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], ["doc_id", "fp"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), of, "doc_id long, fp long")


def _half(fp: str | Column, side: int) -> Column:
    return F.shiftrightunsigned(fp, 32) if side else F.col(fp).bitwiseAND(F.lit(0xFFFFFFFF))


def _links(fps: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect all of the distinct ``fp`` within two bits of each other."""
    table = fps.select("fp", F.posexplode(F.array(_half("fp", 0), _half("fp", 1))).alias("side", "half"))
    # Of two halves one bit apart, the one without that bit looks up the other.
    ball = F.expr("explode(array_distinct(concat(array(half), transform(sequence(0, 31), i -> half | shiftleft(1L, i)))))")
    crowded = written(table.groupBy("side", "half").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED), "crowded").select("side", "half")
    probes = table.select("fp", "side", ball.alias("half"))
    left = probes.join(crowded, ["side", "half"], "left_anti").select(F.col("fp").alias("a"), "side", "half")
    right = table.select(F.col("fp").alias("b"), "side", "half")
    close = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE) & (F.col("a") != F.col("b"))
    matched = left.join(right, ["side", "half"]).where(close).select("a", "b")

    around = probes.join(crowded, ["side", "half"], "left_semi").select("fp").distinct()
    flips = [F.col("fp")] + [F.col("fp").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)]
    centres = around.select("fp", F.explode(F.array(*flips)).alias("centre"))
    hubs = centres.groupBy("centre").agg(F.min("fp").alias("b"), F.max("fp").alias("_top")).where("b < _top").select("centre", "b")
    starred = centres.join(hubs, "centre").where(F.col("fp") != F.col("b")).select(F.col("fp").alias("a"), "b").distinct()
    return matched.unionByName(starred)


def duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` the smallest ``doc_id``
    reachable over links. A null or empty text has fingerprint zero and is linked like any
    other. A row without ``doc_id`` keeps its fingerprint and takes part under no id. Rows
    that repeat a ``doc_id`` are each returned. ``max_distance`` is 2, or 0 for equal
    fingerprints only.
    """
    if max_distance not in (0, MAX_DISTANCE):
        raise ValueError("fingerprints are linked at a distance of 0 or 2 bits")
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    first = written(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = _links(first.select("fp")) if max_distance else empty(docs.sparkSession, "a long, b long")
    joined = components(links)
    grouped = first.join(joined, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(smallest, "component").select(F.col("fp").alias("_fp"), "component_id")
    return marked.join(classes, F.col("fp") == F.col("_fp")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
