"""Which languages a text is written in, and how much of it is in each.

A text is a mixture: each word comes from one language, with the probability
that the language's letter trigrams give it. Expectation-maximisation finds
the shares of the languages that make the text likeliest. More languages
always fit a little better, so a language is only taken in if the likelihood
grows by more than the penalty for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import with_results

UNKNOWN = "und"
TRIGRAMS = 1 << 14  # trigrams are hashed to so many numbers
PENALTY = 10.0  # log-likelihood that another language must add, besides half the log of the words
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letter_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of bytes of the text's words with spaces around them, and where each word's begin."""
    line = b" " + b" ".join(text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()) + b" "
    codes = np.frombuffer(line, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.empty(0, np.uint32), np.empty(0, np.intp)
    hashed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D))
    return hashed >> np.uint32(18), np.flatnonzero(codes[:-2] == 32)


def learn_languages(docs: DataFrame, lang: str = "lang", text: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log-probability of each trigram in each, from all rows with both columns set.

    Each task adds up its own texts before anything is shuffled; what comes
    to the driver has one number for a language and trigram at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name not in totals:
                    totals[name] = np.zeros(TRIGRAMS, np.int64)
                totals[name] += np.bincount(letter_trigrams(t)[0], minlength=TRIGRAMS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used])],
                names=["lang", "trigram", "n"],
            )

    seen = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string"), text)
    counts = seen.mapInArrow(count, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    names = sorted(found["lang"].unique())
    table = np.full((TRIGRAMS, len(names)), 0.5)
    table[found["trigram"].to_numpy(int), found["lang"].map(names.index).to_numpy(int)] += found["n"].to_numpy(float)
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def fit_shares(likelihood: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Shares of the columns in a mixture of rows, and the log-likelihood; ``likelihood`` holds logarithms."""
    top = likelihood.max(axis=1, keepdims=True)
    scaled = np.exp(likelihood - top)
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1], np.float32)
    for _ in range(rounds if len(shares) > 1 else 0):
        before, shares = shares, ((1 / (scaled @ shares)) @ scaled) * shares / len(scaled)
        if np.abs(shares - before).max() < 1e-3:
            break
    return shares, float(np.log(scaled @ shares).sum() + top.sum())


def mixture(likelihood: np.ndarray, penalty: float = PENALTY) -> dict[int, float]:
    """Chosen columns and their shares, largest first."""
    totals = likelihood.sum(axis=0)
    best = int(totals.argmax())
    chosen, shares, score = [best], np.ones(1), float(totals[best])
    rest = [int(c) for c in np.argsort(-fit_shares(likelihood)[0]) if c != best]
    for column in rest:
        more, fit = fit_shares(likelihood[:, [*chosen, column]])
        if fit - score < penalty + np.log(len(likelihood)) / 2:
            break
        chosen, shares, score = [*chosen, column], more, fit
    return {chosen[i]: float(shares[i]) for i in np.argsort(-shares, kind="stable")}


def identify_languages(
    docs: DataFrame, model: tuple[list[str], np.ndarray], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``lang_pred``, its share of the words as ``score``, and all ``languages`` with their ``shares``.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if nothing was learned.
    """
    names, table = model
    sent = docs.sparkSession.sparkContext.broadcast(table)

    def start() -> Callable:
        table = sent.value

        def identify(texts: list[str]) -> list[tuple]:
            rows = []
            for t in texts:
                codes, words = letter_trigrams(t)
                if not names or not len(words) or not any(map(str.isalpha, t)):
                    rows.append((UNKNOWN, 0.0, [], []))
                    continue
                found = mixture(np.add.reduceat(table[codes], words, axis=0))
                languages, shares = [names[c] for c in found], list(found.values())
                rows.append((languages[0], min(1.0, shares[0]), languages, shares))
            return rows

        return identify

    results = {"lang_pred": "string", "score": "double", "languages": "array<string>", "shares": "array<double>"}
    return with_results(docs, [key], text, results, start)


def held_out(key: str = "doc_id") -> Column:
    """A third of all rows, by the checksum of their key, that models don't learn from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1
