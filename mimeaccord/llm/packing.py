"""Packing of tokenised documents into training sequences of fixed length.

Documents become pieces of at most one sequence. Shortest-pack-first then works on the
histogram of piece lengths alone: lengths are placed from the longest to the shortest,
each into the packs that are emptiest so far, and only counts of packing patterns are
kept. Pieces of a length are numbered across the corpus, and the number tells each piece
its pattern, sequence and offset. The histogram has one bin per length, so planning costs
the same for any amount of documents.

Documents whose order matters are packed stretch by stretch instead: each stretch has a
histogram of its own, and its sequences hold its documents only.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mimeaccord.llm.common import map_batches, ranked_in_groups, text_blocks, written

SEQUENCE_TOKENS = 4096
END_ID = 2
# Words whose ids a Python worker remembers.
REMEMBERED = 800_000
# Sequence numbers set apart for each stretch of documents that keep their order.
STRETCH_SEQUENCES = 1 << 28

# Lower-case letters and the marks behind them, which the tokenizer never joins.
_PLAIN = re.compile(rb"([a-z]+)([^A-Za-z0-9'<|\s\x80-\xff]*)")


class WordIds:
    """Token ids of texts, as little-endian 32-bit values.

    For a tokenizer that drops white space and never joins characters across it, the ids
    of a text are those of its words in a row. Words repeat, so each is tokenised once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def _tokenised(self, word: bytes) -> bytes:
        ids = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _new(self, word: bytes) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain and plain[2]:
            made = b"".join(self.known.get(part) or self._new_part(part) for part in plain.groups())
        else:
            made = self._tokenised(word)
        self.known[word] = made
        return made

    def _new_part(self, part: bytes) -> bytes:
        self.known[part] = made = self._tokenised(part)
        return made

    def ids(self, text: str) -> bytes:
        data = text.encode("utf-8", "replace")
        if b"<|" not in data:  # names of special tokens are matched as written
            data = data.lower()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, new, out = self.known.get, self._new, []
        for block in text_blocks(data):
            out.append(b"".join([known(w) or new(w) for w in block.split()]))
        return b"".join(out)


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
PIECES = ", ".join(f"{name} long" for name in NAMES)
PACKED = f"{PIECES}, sequence_id long, offset long"


def pieces(
    docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, stretch: Column | None = None
) -> DataFrame:
    """Pieces of at most ``sequence_tokens`` ids of every document's ids and ``end_id``.

    ``tokenizer`` is the path of a tokenizer file that all executors can read. The column
    ``stretch`` has each document's value of ``stretch``, 0 without one.
    """
    end = struct.pack("<I", end_id)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder, rows = _word_ids(tokenizer), []
        for doc, text, part_of in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            ids = encoder.ids(text.as_py() or "") + end
            total = len(ids) // 4
            for start in range(0, total, sequence_tokens):
                part = ids[4 * start : 4 * (start + sequence_tokens)]
                rows.append((doc, start, len(part) // 4, zlib.crc32(part), total, part_of))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
        return pa.RecordBatch.from_arrays(columns, [*NAMES, "stretch"])

    number = F.lit(0) if stretch is None else stretch
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), number.cast("long").alias("stretch"))
    return map_batches(rows, cut, f"{PIECES}, stretch long")


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(count, lengths)`` of each packing pattern for ``histogram`` (length to number of pieces)."""
    # A pattern is a chain (pattern before, length added); open_[s] has counts of those with s ids free.
    open_: list[list[list]] = [[] for _ in range(capacity + 1)]
    top = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while top and not open_[top]:
                top -= 1
            if top >= length and open_[top]:
                count, chain = group = open_[top][-1]
                used = min(left, count)
                group[0] -= used
                if not group[0]:
                    open_[top].pop()
                open_[top - length].append([used, (chain, length)])
                left -= used
                continue
            deep = capacity // length
            for fill, packs in ((deep, left // deep), (left % deep, 1)):
                if fill and packs:
                    chain = None
                    for _ in range(fill):
                        chain = (chain, length)
                    open_[capacity - fill * length].append([packs, chain])
                    top = max(top, capacity - fill * length)
            left = 0
    plan = []
    for groups in open_:
        for count, chain in groups:
            lengths = []
            while chain:
                chain, length = chain
                lengths.append(length)
            plan.append((count, lengths[::-1]))
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, first sequence, offset) of the ranks that share a pattern's place."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for count, lengths in plan:
        offset = 0
        for length in lengths:
            first = ranks.get(length, 0)
            places.setdefault(length, []).append((first, sequence, offset))
            ranks[length] = first + count
            offset += length
        sequence += count
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def _placed(places: dict[int, np.ndarray], lengths: np.ndarray, ranks: np.ndarray) -> list[pa.Array]:
    """Sequences and offsets of the pieces with these ``lengths`` and ``ranks``."""
    made = np.empty((2, len(lengths)), np.int64)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        table = places[int(length)]
        found = table[np.searchsorted(table[:, 0], ranks[at], side="right") - 1]
        made[0, at], made[1, at] = found[:, 1] + ranks[at] - found[:, 0], found[:, 2]
    return [pa.array(made[0]), pa.array(made[1])]


def pack(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Every row of ``docs`` is packed, also repeated ones and those without ``doc_id``; a null
    or empty text is the end id alone. Pieces of a sequence lie side by side from offset 0.
    """
    cut = written(pieces(docs, tokenizer, sequence_tokens, end_id).select(*NAMES), "pieces")
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    places = _places(plan_packs(histogram, sequence_tokens))

    def placed(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, ranks = (np.asarray(batch.column(i)) for i in (2, 5))
        return pa.RecordBatch.from_arrays([*batch.columns[:5], *_placed(places, lengths, ranks)], [*NAMES, "sequence_id", "offset"])

    # Equal pieces may change places without changing any sequence's content.
    key = F.struct("doc_id", "start", "ids_crc32")
    ranked = ranked_in_groups(cut.withColumn("_key", F.xxhash64(key)), "length", "_key").select(*NAMES, "_rank")
    return map_batches(ranked, placed, PACKED)


def pack_in_order(
    docs: DataFrame, stretch: Column, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """As :func:`pack`, with each stretch of the documents in sequences of its own.

    ``stretch`` numbers the stretches from 0, and ``sequence_id`` follows their order, with
    gaps. A stretch is packed by one task and leaves one sequence partly filled, so it
    should hold a few thousand documents.
    """

    def packed(rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        order = np.argsort(lengths, kind="stable")
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.arange(len(order)) - np.searchsorted(lengths[order], lengths[order])
        places = _places(plan_packs(Counter(lengths.tolist()), sequence_tokens))
        sequences, offsets = _placed(places, lengths, ranks)
        first = rows["stretch"][0].as_py() * STRETCH_SEQUENCES
        return rows.select(NAMES).append_column("sequence_id", pc.add(sequences, first)).append_column("offset", offsets)

    return pieces(docs, tokenizer, sequence_tokens, end_id, stretch).groupBy("stretch").applyInArrow(packed, PACKED)
