"""Shared helpers: run a function over every text of a table, and split and hash words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}

#: Maps A-Z to a-z and every ASCII character that is no letter or digit to a space.
LETTERS_AND_DIGITS = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)

#: Texts that a task turns into Python objects together.
TEXTS_AT_ONCE = 128

_MULTIPLIER = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task's memory doesn't follow the session's batch size."""
    for batch in batches:
        for i in range(0, max(1, batch.num_rows), TEXTS_AT_ONCE):
            yield batch.slice(i, TEXTS_AT_ONCE)


def with_results(
    table: DataFrame, keep: list[str], text: str, results: dict[str, str], start: Callable[[], Callable]
) -> DataFrame:
    """``keep`` columns of ``table`` and, for each row, what a function makes of its text.

    ``start`` runs once in each task and returns a function from a list of
    texts (strings, NULL given as empty) to a list of tuples in the order of
    ``results`` (column name to type). Other columns of ``table`` are left
    out, so their names can't clash with the results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in in_parts(batches):
            rows = work([t or "" for t in batch.column(len(keep)).to_pylist()])
            columns = list(zip(*rows)) if rows else [()] * len(results)
            arrays = [pa.array(c, ARROW_TYPES[kind]) for c, kind in zip(columns, results.values())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(keep))] + arrays, names=[*keep, *results]
            )

    made = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in results.items()))
    schema = StructType([*(table.schema[c] for c in keep), *made.fields])
    return table.select(*keep, text).mapInArrow(run, schema)


class Reused(dict):
    """What ``make`` gives for a key, made once for keys in recent use.

    At most twice ``most`` values are kept; those not used lately go first.
    """

    def __init__(self, make: Callable, most: int) -> None:
        super().__init__()
        self._make, self._most, self._older = make, most, {}

    def __missing__(self, key):
        value = self._older.pop(key, None)
        if value is None:
            value = self._make(key)
        if len(self) >= self._most:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


def plain_words(text: str) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and any non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(LETTERS_AND_DIGITS).split()


def spaced_words(text: str) -> list[bytes]:
    """Words between ASCII white space, unchanged."""
    return text.encode("utf-8", "surrogatepass").split()


def word_hashes(words: Iterable[bytes], count: int) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, count)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that each depends on all others."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes, none if there are fewer words.

    Runs of 1, 2, 4, ... words are hashed by doubling, and those that sum to
    ``size`` are put together.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done = np.zeros(count, np.uint64), 0
    run, length = hashes, 1
    while done < size:
        if size & length:
            total = total * np.uint64(pow(_MULTIPLIER, length, 1 << 64)) + run[done : done + count]
            done += length
        if done < size:
            run = run[:-length] * np.uint64(pow(_MULTIPLIER, length, 1 << 64)) + run[length:]
            length *= 2
    return mixed(total)
