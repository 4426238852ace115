"""Every corpus operator applied to the ``documents`` table of a folder.

Each function takes ``(spark, root)``, reads all of ``{root}/documents.parquet``
and returns one row per document unless its docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    bpe,
    clustering,
    language_model,
    licences,
    line_runs,
    mixing,
    near_duplicates,
    pseudonyms,
    quality,
    search,
    secrets,
    sharding,
    signatures,
)

#: Documents are placed on this many shards.
SHARDS = [f"shard-{i:03d}" for i in range(64)]
#: Files of documents are taken in as many batches when common lines are counted.
BATCHES = 4


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind the pseudonyms, from ``spark.marketlens.pseudonymKey``.
    The default only suits data that is not personal."""
    return spark.conf.get("spark.marketlens.pseudonymKey", "marketlens")


def word_tokenizer() -> str:
    """Path of the vocabulary that documents are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document."""
    return mixing.mix_report(documents(spark, root))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Texts with pseudonyms in place of personal data."""
    return pseudonyms.pseudonym_report(documents(spark, root), pseudonym_key(spark))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable plain word counts and a language model find each document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return language_model.score_documents(documents(spark, root), ranks)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every twentieth document as a query: one row
    per query and document found."""
    docs = documents(spark, root)
    queries = docs.filter(F.col("doc_id") % 20 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search.search(docs, queries)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where texts hold passwords, keys and tokens."""
    return secrets.secret_report(documents(spark, root))


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document is in."""
    return near_duplicates.duplicate_classes(documents(spark, root))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences that a text is, or names in a line."""
    return licences.scan_licences(documents(spark, root))


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document."""
    return sharding.place(documents(spark, root), SHARDS)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens, and digests of the token ids and of the decoded text."""
    return bpe.encode_documents(documents(spark, root), word_tokenizer()).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and whether the document is good enough to keep."""
    return quality.quality_report(documents(spark, root))


def ranked_passages(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each text of ``benchmark``: one row per text and
    document found."""
    return signatures.rank(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each vector of ``embeddings``."""
    return clustering.cluster(spark.read.parquet(f"{root}/embeddings.parquet"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Number of lines, number of those dropped because ten or more documents have
    them, and a digest of the rest."""
    docs = documents(spark, root)
    file = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(BATCHES))
    kept = line_runs.drop_common_lines([docs.filter(file == k) for k in range(BATCHES)], docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
