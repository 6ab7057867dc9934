"""Turn raw documents into tokens for training a language model.

Each stage takes (spark, docs, folder) and works on all that the one before
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.chunked_bpe import encode_texts
from revlens.llm.decontamination import find_benchmark_words
from revlens.llm.language_mixture import UNKNOWN, identify_languages, learn_languages
from revlens.llm.near_duplicates import group_near_duplicates
from revlens.llm.repeated_passages import remove_repeats
from revlens.llm.work_folder import written


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows as one column beside the text, so that results can't clash with their columns."""
    return docs.select(F.struct("*").alias("row"), "text")


def set_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace ``lang`` by the main language of the text; a text in no known language goes."""
    found = identify_languages(_packed(docs), learn_languages(docs), key="row")
    known = found.where(F.col("lang_pred") != UNKNOWN)
    return known.select(*(F.col("lang_pred" if c == "lang" else f"row.{c}").alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    kept = group_near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept.hint("merge"), "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("doc_id", "text", F.struct(*others).alias("row"))
    found = remove_repeats(rows, carry="row").where((F.col("n_removed") == 0) | (F.col("rest") != ""))
    changed = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return found.select(*((changed[c] if c in changed else F.col(f"row.{c}")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = find_benchmark_words(_packed(docs), benchmark, key="row")
    return found.where(F.size("hit_words") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, checked by digests of the ids and of the decoded text."""
    return encode_texts(docs, keep_tokens=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", set_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each writes its result before the next one reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
