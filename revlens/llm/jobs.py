"""Jobs over the tables of a folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    cap_filters,
    chunked_bpe,
    collision_search,
    decontamination,
    language_mixture,
    license_scan,
    near_duplicates,
    quality_crf,
    repeated_passages,
    token_alignment,
    token_counts,
    url_filter,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and at the end of each of its words, and whether they fit into 4,096."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), keep_prefixes=True)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License mentions and grants in every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return chunked_bpe.encode_texts(_table(spark, folder, "documents"))


def find_benchmark_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    found = decontamination.find_benchmark_words(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )
    return decontamination.summarise_hits(found)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl or keep every page, by its URL."""
    return url_filter.filter_urls(_table(spark, folder, "pages"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels that aren't held out."""
    docs = _table(spark, folder, "documents")
    out = language_mixture.held_out()
    model = quality_crf.learn_quality(docs, _table(spark, folder, "labels").where(~out))
    return quality_crf.score_quality(docs, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_bad_lines"
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    docs = _table(spark, folder, "documents")
    out = language_mixture.held_out()
    model = language_mixture.learn_languages(docs.where(~out))
    return language_mixture.identify_languages(docs, model).select(
        "doc_id", out.alias("held_out"), "lang_pred", "score", "languages", "shares"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return collision_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document without passages of 50 words that an earlier document has."""
    found = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("rest", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document."""
    return token_alignment.align_tokens(_table(spark, folder, "documents"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every vector, among those with its label."""
    return cap_filters.group_near_vectors(_table(spark, folder, "embeddings"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along its table's four main components, whitened; a deviation too large for a long is NULL."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
