"""The corpus operators applied to a folder of tables, each ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwright.llm import (
    language_model, mixing, packing, phrases, privacy, quality, sharding, simhash, substrings, token_counts, vectors, whitening,
)
from streamwright.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document (three-word shingles, three bits)."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot among 8 shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less: shares by the square root of their bytes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), temperature=0.5, copy_col="copy")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans with a digest of the pattern matches."""
    found = privacy.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in privacy.KINDS],
                        F.sha2(written(of(*privacy.KINDS)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"), threshold=0.98)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere too."""
    kept = substrings.remove_repeated(read_table(spark, tables_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document by word frequencies and by the recurrent model."""
    return language_model.score_documents(read_table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates along the four directions of most variance, with unit variance."""
    rows = whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=4)
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def phrase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases of two to five words that occur together far more often than chance."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"), min_count=100, longest=5, top=2000)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds 2,048."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.prefix_counts(read_table(spark, tables_dir, "documents"), vocabulary)
    tokens = token_counts.tokens_of_prefix(F.col("counts"), F.size("counts"))
    return counts.select("doc_id", "n_bytes", tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 2048)
