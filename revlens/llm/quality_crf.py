"""Quality of documents from the quality of their lines.

A linear-chain conditional random field labels each line good or bad. It sees
what kinds of characters and words the line and its neighbours have, and how
likely a label is to go on in the next line. The score of a document is the
probability that a line is good, averaged over lines by their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from math import exp

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.texts import with_results

TRAINING_DOCUMENTS = 6_000  # a bounded sample of the labelled documents, about 10 MB of figures
MOST_LINES = 500_000  # of these documents together
TRAINING_LINES = 64  # longer documents are learned from in parts of so many lines

_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:'\"-()?", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~"]
FEATURES = len(_KINDS) + 5


def line_features(lines: list[bytes]) -> np.ndarray:
    """For each line: shares of kinds of characters, length, repeated words and lines, and how it ends."""
    copies = Counter(lines)
    rows = []
    for line in lines:
        size, words = len(line) or 1, line.split()
        rows.append([
            *(1 - len(line.translate(None, kind)) / size if line else 0.0 for kind in _KINDS),
            min(len(line), 1000) / 1000,
            len(line) / (len(words) or 1) / 20 if len(line) < 2000 else 0.5,
            1 - len(set(words)) / (len(words) or 1),
            float(copies[line] > 1),
            float(line[-1:] in (b".", b"?", b"!", b":")),
        ])
    return np.array(rows, np.float64)


def with_neighbours(features: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it, and a constant."""
    edge = np.zeros((1, features.shape[1]))
    return np.hstack([
        features, np.vstack([edge, features[:-1]]), np.vstack([features[1:], edge]), np.ones((len(features), 1))
    ])


def good_probabilities(evidence: list[float], change: float) -> list[float]:
    """Probability that each line is good, by the forward-backward algorithm.

    ``evidence`` holds the log-odds of each line on its own, and ``change``
    is the weight of a label differing from the one before, relative to 1.
    """
    odds = [exp(max(-30.0, min(30.0, e))) for e in evidence]
    forward, backward, last = [], [1.0], 1.0
    for i, o in enumerate(odds):
        before = (last + change) / (1 + change * last) if i else 1.0
        last = before * o
        forward.append(last)
    for o in odds[:0:-1]:
        after = backward[-1] * o
        backward.append((after + change) / (1 + change * after))
    return [f * b / (1 + f * b) for f, b in zip(forward, reversed(backward))]


def fit_weights(documents: list[tuple[int, np.ndarray]], rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights of the features and of a change of label, from (label, features with neighbours).

    Only documents are labelled, so all lines of one share its label. Both
    labels count the same in sum. Steps follow the gradient of the
    conditional likelihood, less a penalty on large weights.
    """
    parts = [(y, x[i : i + TRAINING_LINES]) for y, x in documents for i in range(0, len(x), TRAINING_LINES)]
    lengths = np.array([len(x) for _, x in parts])
    x = np.zeros((len(parts), lengths.max(), parts[0][1].shape[1]))
    for i, (_, rows) in enumerate(parts):
        x[i, : len(rows)] = rows
    good = np.array([float(y) for y, _ in parts])
    real = np.arange(x.shape[1]) < lengths[:, None]
    weight = np.where(good == 1, 0.5 / max(1, good.sum()), 0.5 / max(1, (1 - good).sum()))
    weight = weight / lengths
    w, stay = np.zeros(x.shape[2]), 0.0
    moment, size = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, rounds + 1):
        odds = np.exp(np.clip(x @ w, -30, 30))
        odds[~real] = 1.0
        change = exp(-stay)
        forward, backward = np.ones_like(odds), np.ones_like(odds)
        forward[:, 0] = odds[:, 0]
        for t in range(1, x.shape[1]):
            forward[:, t] = odds[:, t] * (forward[:, t - 1] + change) / (1 + change * forward[:, t - 1])
        for t in range(x.shape[1] - 2, -1, -1):
            after = np.where(real[:, t + 1], backward[:, t + 1] * odds[:, t + 1], 1.0)
            backward[:, t] = (after + change) / (1 + change * after)
        both = forward * backward
        missing = np.where(real, good[:, None] - both / (1 + both), 0.0) * weight[:, None]
        a, b = forward[:, :-1], (odds * backward)[:, 1:]
        changes = np.where(real[:, 1:], change * (a + b) / (1 + a * b + change * (a + b)), 0.0)
        slope = np.append(np.einsum("dt,dtf->f", missing, x) - 1e-4 * w, (changes * weight[:, None]).sum() - 1e-2 * stay)
        moment = 0.9 * moment + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        w, stay = w + move[:-1], max(0.0, stay + move[-1])
    return w, exp(-stay)


def learn_quality(
    docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, most_lines: int = MOST_LINES,
    key: str = "doc_id", text: str = "text", label: str = "quality",
) -> tuple[np.ndarray, float]:
    """Weights from ``most`` labelled documents at most, drawn by a hash of their key.

    They have no more than ``most_lines`` lines together; one with more than a
    hundredth of these isn't drawn.
    """
    drawn = (
        labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("_label"))
        .dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(most)
    )

    def start() -> Callable:
        return lambda texts: [(line_features(_lines(t)).ravel().tolist(),) for t in texts]

    chosen = docs.select(key, text).join(F.broadcast(drawn), key)
    breaks = F.coalesce(F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit(""))), F.lit(0))
    few = chosen.select(key, (breaks + 1).alias("_lines")).where(F.col("_lines") * 100 <= most_lines)
    so_far = F.sum("_lines").over(Window.orderBy(F.xxhash64(key), key))  # over drawn documents only
    chosen = chosen.join(F.broadcast(few.select(key, so_far.alias("_so_far")).where(F.col("_so_far") <= most_lines)), key)
    rows = with_results(chosen, ["_label", key], text, {"features": "array<double>"}, start).orderBy(key).collect()
    if not rows:
        return np.zeros(3 * FEATURES + 1), 1.0
    return fit_weights([(r["_label"], with_neighbours(np.reshape(r["features"], (-1, FEATURES)))) for r in rows])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``score``, from 0 (bad) to 1 (good), and ``n_bad_lines`` of every document; a NULL or empty text is one empty line."""
    weights, change = model

    def start() -> Callable:
        def score(texts: list[str]) -> list[tuple]:
            rows = []
            for t in texts:
                lines = _lines(t)
                good = good_probabilities((with_neighbours(line_features(lines)) @ weights).tolist(), change)
                sizes = [len(line) + 1 for line in lines]
                mean = sum(p * n for p, n in zip(good, sizes)) / sum(sizes)
                rows.append((min(1.0, max(0.0, mean)), sum(p < 0.5 for p in good)))
            return rows

        return score

    return with_results(docs, [key], text, {"score": "double", "n_bad_lines": "long"}, start)


def _lines(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split(b"\n")
