"""From raw documents to packed training sequences, in five stages.

Every stage reads what the stage before it kept and writes its own result to the session's
work folder: low-quality documents go, one document of each group of near-duplicates stays,
secrets are masked, sources are interleaved to their target weights, and the documents are
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mimeaccord.llm import interleave, packing, passage_quality, secret_scan, simhash
from mimeaccord.llm.common import without_copies, written
from mimeaccord.llm.queries import default_tokenizer
from mimeaccord.operators.context import sized_lookup
from mimeaccord.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    model = passage_quality.train(docs, read_table(spark, folder, "labels"))
    scored = passage_quality.scored(docs, model, "_quality_score")
    return scored.where(F.col("_quality_score") >= passage_quality.THRESHOLD).drop("_quality_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that repeat one with a smaller ``doc_id``, and without copies of a row.

    Rows without an id stay, one for each text.
    """
    groups = simhash.duplicate_groups(docs, shingle_words=3, max_distance=2)
    copies = written(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    kept = docs.join(sized_lookup(copies)[0], "doc_id", "left_anti").select(docs.columns)
    return without_copies(kept)[0]


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with confirmed secrets masked."""
    return secret_scan.masked(docs, secret_scan.scan(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in the order that mixes sources by the square root of their sizes."""
    return interleave.in_mixed_order(docs, interleave.interleave(docs, interleave.tempered_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences of 4096 tokens, in the order of the mix."""
    return packing.pack_in_order(docs, interleave.stored_stretch(), default_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name}")
    return docs
