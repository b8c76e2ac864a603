"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mimeaccord.llm import (
    fill_middle,
    interleave,
    language_mixture,
    licence_scan,
    line_frequency,
    packing,
    passage_quality,
    personal_data,
    secret_scan,
    simhash,
    toxicity,
    vector_graph,
)
from mimeaccord.llm.common import held_out
from mimeaccord.sources.tables import read_table


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents whose fingerprints chain within two bits."""
    return simhash.duplicate_groups(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), default_tokenizer())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The order of all documents that mixes sources by the square root of their sizes."""
    docs = read_table(spark, folder, "documents")
    return interleave.interleave(docs, interleave.tempered_weights(docs))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in the documents that could be a secret, with its probability and verdict."""
    return secret_scan.scan(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: each document's quality by its passages."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = passage_quality.train(docs, read_table(spark, folder, "labels"))
    scored = passage_quality.scored(docs, model)
    good = (F.col("score") >= passage_quality.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", good.alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, languages``: each document's languages as a mixture."""
    docs = read_table(spark, folder, "documents")
    found = language_mixture.identified(docs, language_mixture.train(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def line_frequency_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it is kept once its source's common lines are gone."""
    return line_frequency.judged(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for vectors of a label with a cosine of 0.93 or more."""
    return vector_graph.linked_vectors(read_table(spark, folder, "embeddings"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with its family."""
    docs = read_table(spark, folder, "documents")
    return licence_scan.scanned(docs, licence_scan.train(docs))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, card and telephone numbers in every document, disguised ones included."""
    return personal_data.detected(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: how likely each document is toxic."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.scored(docs, toxicity.train(docs, read_table(spark, folder, "labels")))
    toxic = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", toxic.alias("predicted"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the result and of the text made from it again."""
    made = fill_middle.transformed(read_table(spark, folder, "documents"))
    again = fill_middle.restored(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(again, 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
