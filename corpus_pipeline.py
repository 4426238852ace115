"""From raw documents to token ids: filter, deduplicate, pseudonymise, mix, encode.

``run`` applies the stages to the ``documents`` table of a folder. Each stage
works on all that the one before it kept; its result is written as a table that
the next one reads, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, mixing, near_duplicates, pseudonyms, quality
from marketlens.llm.queries import documents, pseudonym_key, word_tokenizer
from marketlens.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.drop_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight; a document may appear twice."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    return bpe.encode_documents(docs, word_tokenizer()).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("pseudonyms", pseudonymise),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus of a folder."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
