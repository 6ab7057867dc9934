"""Remove passages that an earlier document already has.

A passage counts from ``WINDOW_WORDS`` consecutive words on. Every window of so
many words has an anchor: the run of ``ANCHOR_WORDS`` in it with the least
hash. Equal windows have equal anchors, and neighbouring windows mostly share
theirs, so anchors are a few hundredths of all words. Only windows whose
anchor stands in several documents are hashed and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.llm.texts import in_parts, spaced_words, window_hashes, with_results, word_hashes
from revlens.llm.work_folder import written

WINDOW_WORDS = 50
ANCHOR_WORDS = 10


def anchors(hashes: np.ndarray, window: int = WINDOW_WORDS) -> np.ndarray:
    """For each window of words, the hash of its anchor."""
    grams = window_hashes(hashes, min(ANCHOR_WORDS, window))
    span, done = window - min(ANCHOR_WORDS, window) + 1, 1
    if len(grams) < span:
        return np.empty(0, np.uint64)
    least = grams
    while done < span:
        step = min(done, span - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return least


def _hashes(text: str) -> tuple[list[bytes], np.ndarray]:
    words = spaced_words(text)
    return words, word_hashes(words, len(words))


def _joined_back(rows: DataFrame, value: str) -> DataFrame:
    """Per ``id``, those of its values that also stand in a row with another ``id``, with the smallest such id."""
    several = rows.groupBy(value).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # Dealt anew, so that both sides of the join are shuffled for it and Spark can split a frequent value.
    return rows.join(several.select(value, "first").hint("rebalance"), value)


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text", carry: str | None = None
) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``rest``: the text as it is, or what stays of it if words go.

    ``carry`` names another column to hand through. Words that stay have one
    space between them.

    A word goes if it lies in a window of ``window`` consecutive words that
    also begins in a document with a smaller key. Repeats within one document
    stay, and so does everything in documents shorter than a window. NULL and
    empty texts have no words. Keys are distinct integers.
    """
    others = [] if carry is None else [F.col(carry).alias("carried")]
    carrying = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), *others)
    docs = carrying.select("id", "text")

    def sign():
        def work(texts: list[str]) -> list[tuple]:
            rows = []
            for t in texts:
                hashes = _hashes(t)[1]
                whole = window_hashes(hashes, len(hashes)).view(np.int64) if len(hashes) >= window else [None]
                rows.append((whole[0], np.unique(anchors(hashes, window)).view(np.int64)))
            return rows

        return work

    signed = with_results(docs, ["id"], "text", {"whole": "long", "anchors": "array<long>"}, sign)
    signed = written(signed, "anchors")
    # Of equal documents, only the first is looked at further: the others go as a whole.
    long = signed.where("whole IS NOT NULL")
    copies = long.select("id").join(long.groupBy("whole").agg(F.min("id").alias("id")), "id", "left_anti")
    places = signed.join(copies, "id", "left_anti").select("id", F.explode("anchors").alias("anchor"))
    shared = _joined_back(places, "anchor").groupBy("id").agg(F.collect_list("anchor").alias("shared"))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            parts = []
            for t, sought in zip(batch["text"].to_pylist(), batch["shared"]):
                hashes = _hashes(t)[1]
                found = window_hashes(hashes, window)[np.isin(anchors(hashes, window).view(np.int64), sought.values.to_numpy())]
                parts.append(np.unique(found).view(np.int64))
            if parts:
                ids = np.repeat(batch["id"].to_numpy(), [len(p) for p in parts])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(parts))], names=["id", "window"])

    windows = docs.join(shared.hint("merge"), "id").select("id", "text", "shared").mapInArrow(hash_windows, "id long, window long")
    windows = written(windows, "windows")
    repeated = _joined_back(windows, "window").where("id > first").groupBy("id").agg(F.collect_list("window").alias("repeated"))

    handed = [f for f in carrying.schema.fields if f.name != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            counts, removed, rest = [], [], []
            for t, sought, copy in zip(batch["text"].to_pylist(), batch["repeated"], batch["copy"].to_pylist()):
                words = spaced_words(t or "")
                stay = np.full(len(words), not copy)
                if sought.is_valid:
                    begins = np.isin(window_hashes(_hashes(t)[1], window).view(np.int64), sought.values.to_numpy())
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[: len(begins)] += begins
                    edges[window : window + len(begins)] -= begins
                    stay &= np.cumsum(edges[:-1]) == 0
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                left = t if stay.all() else b" ".join(w for w, s in zip(words, stay) if s).decode("utf-8", "surrogatepass")
                rest.append(left)
            made = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(rest, pa.string())]
            given = [batch[f.name] for f in handed]
            yield pa.RecordBatch.from_arrays(given + made, names=[*(f.name for f in handed), "n_words", "n_removed", "rest"])

    marked = repeated.unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    result = StructType([*handed, *StructType.fromDDL("n_words long, n_removed long, rest string").fields])
    found = carrying.join(marked.hint("merge"), "id", "left").mapInArrow(cut, result)
    return found.withColumnsRenamed({"id": key} | ({} if carry is None else {"carried": carry}))
