"""Alignment of the tokens that two tokenizers make of the same text.

Each tokenizer gives a sparse matrix with a row for each token and a one in the
columns of its bytes. The product of one with the transpose of the other links
tokens that overlap, with the number of bytes they share. Where tokens of both
end at the same byte, a group of tokens ends; the product of the two matrices
of tokens and groups links all tokens that share a group. Texts of a batch
stand one after the other in the same matrices.

How many documents link a pair of token ids is counted over the whole corpus.
Documents are put into blocks of bounded size, and each block keeps the pairs
of its documents once. So only these pairs meet the corpus-wide counts, not
every link of every document.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.llm.texts import in_parts
from revlens.llm.work_folder import written

BLOCK_BYTES = 8 << 20  # of text whose pairs are kept together; a longer text is a block of its own
ENTRIES_AT_ONCE = 1 << 20  # of a product
#: How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Such vocabularies write a byte as its Latin-1 character, or from U+0100 on if that can't be printed.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTES = {chr(b): b for b in range(256) if b not in _HIDDEN} | {chr(256 + i): b for i, b in enumerate(_HIDDEN)}


class ByteTokenizer:
    """Tokens of a byte-level BPE vocabulary in a tokenizers file; ``pieces`` has the bytes of each id."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["id"]: t["content"].encode() for t in described["added_tokens"]}
        vocabulary = described["model"]["vocab"]
        own = {bytes(_BYTES[c] for c in token): i for token, i in vocabulary.items() if i not in special}
        names = {i: piece for piece, i in own.items()} | special
        self.pieces = [names.get(i, b"") for i in range(max(names) + 1)]
        # If ids follow the order of merges, tiktoken gives the same tokens several times as fast.
        merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        plain = described["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        same = plain and not described["normalizer"] and all(vocabulary["".join(m)] == 256 + i for i, m in enumerate(merges))
        self._fast = tiktoken.Encoding("merges", pat_str=_SPLIT, mergeable_ranks=own, special_tokens={}) if same else None
        self._long_gap = re.compile(r"\s{5000}")  # tiktoken's splitting runs out of stack on far longer ones

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self._fast.encode_ordinary(t) if self._fast and not self._long_gap.search(t)
            else self._tokenizer.encode(t, add_special_tokens=False).ids
            for t in texts
        ]


class PieceTokenizer:
    """Tokens of a SentencePiece model; ``pieces`` has the bytes of each id."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self.pieces = [
            bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._model.id_to_piece, range(self._model.get_piece_size())))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class Incidence(NamedTuple):
    """A matrix of ones in compressed rows: row i has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        counts = np.bincount(self.columns, minlength=width)
        return Incidence(np.append(0, np.cumsum(counts)), rows[np.argsort(self.columns, kind="stable")])


def product(a: Incidence, b: Incidence) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries of a·b as rows, columns and values, by Gustavson's row-wise rule, some rows at a time.

    Row i of the product adds up the rows of ``b`` that the columns of row i of
    ``a`` name. Both list their columns in such an order that equal columns of
    the product come one after the other.
    """
    sizes = np.diff(b.starts)
    made = np.append(0, np.cumsum(sizes[a.columns]))[a.starts]  # entries before each row
    begin, count = 0, len(a.starts) - 1
    while begin < count:
        end = max(begin + 1, int(np.searchsorted(made, made[begin] + ENTRIES_AT_ONCE, "right")) - 1)
        named = a.columns[a.starts[begin] : a.starts[end]]
        size = sizes[named]
        row = np.repeat(np.arange(begin, end), np.diff(made[begin : end + 1]))
        column = b.columns[np.arange(len(row)) + np.repeat(b.starts[named] - np.cumsum(size) + size, size)]
        first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (column[1:] != column[:-1])))[: len(row)]
        yield row[first], column[first], np.diff(np.append(first, len(row)))
        begin = end


class Alignment(NamedTuple):
    """Tokens of several texts in a row: ids, the text that each belongs to, its end in bytes, and its group."""

    ids: tuple[np.ndarray, np.ndarray]
    texts: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of tokens that overlap, and the bytes they share."""
        width = int(self.ends[0][-1]) if len(self.ends[0]) else 0
        first, second = (Incidence(np.append(0, e), np.arange(width)) for e in self.ends)
        return product(first, second.transposed(width))

    def group_incidence(self) -> tuple[Incidence, Incidence]:
        """Tokens and their groups, and groups and their tokens of the other tokenizer."""
        width = int(self.groups[0][-1]) + 1 if len(self.groups[0]) else 0
        first, second = (Incidence(np.arange(len(g) + 1), g) for g in self.groups)
        return first, second.transposed(width)


class Aligner:
    """Encodes texts with a byte-level and a SentencePiece vocabulary, and finds where their tokens end together."""

    def __init__(self, byte_path: str | None, piece_path: str | None) -> None:
        folder = os.environ.get("TOKENIZER_DIR", "")
        self._tokenizers = (
            ByteTokenizer(byte_path or os.path.join(folder, "byte_bpe_50k.json")),
            PieceTokenizer(piece_path or os.path.join(folder, "piece_bpe_32k.model")),
        )
        self._sizes = [np.array([len(p) for p in t.pieces]) for t in self._tokenizers]
        self.spread = max(len(s) for s in self._sizes)  # above all ids
        self._digits = np.arange(self.spread).astype(f"S{len(str(self.spread))}").view(np.uint8).reshape(self.spread, -1)

    def align(self, texts: list[str]) -> Alignment:
        """Tokens of each text after a space; none for an empty one, or if the tokens of either don't give back its bytes."""
        encoded = [self._tokenizers[0].encode([" " + t for t in texts]), self._tokenizers[1].encode(texts)]
        for i, text in enumerate(texts):
            whole = b" " + text.encode("utf-8", "surrogatepass")
            if not text or any(b"".join(map(t.pieces.__getitem__, e[i])) != whole for t, e in zip(self._tokenizers, encoded)):
                encoded[0][i] = encoded[1][i] = []
        ids = tuple(np.fromiter((i for e in side for i in e), np.int64) for side in encoded)
        owners = tuple(np.repeat(np.arange(len(texts)), [len(e) for e in side]) for side in encoded)
        ends = tuple(np.cumsum(size[i]) for size, i in zip(self._sizes, ids))
        common = np.intersect1d(*ends, assume_unique=True)
        return Alignment(ids, owners, ends, tuple(np.searchsorted(common, e) for e in ends))

    def written_groups(self, found: Alignment, count: int) -> list[bytes]:
        """For each text its groups as ``a1,a2|b1;a3|b2,b3``, in ids."""
        a, b = found.groups
        places = np.arange(len(a)) + np.searchsorted(b, a), np.arange(len(b)) + np.searchsorted(a, b, "right")
        digits = self._digits.shape[1]
        line = np.zeros((len(a) + len(b), digits + 1), np.uint8)
        for ids, group, place, end in zip(found.ids, found.groups, places, b"|;"):
            line[place, :digits] = self._digits[ids]
            line[place, digits] = np.where(np.append(group[1:] != group[:-1], True)[: len(group)], end, ord(","))
        borders = sum(np.searchsorted(t, np.arange(count + 1)) for t in found.texts)
        return [line[x:y].tobytes().translate(None, b"\0")[:-1] for x, y in zip(borders, borders[1:])]


def token_links(
    docs: DataFrame, shared_groups: bool = False, byte_path: str | None = None, piece_path: str | None = None,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Every link between tokens of a text: ``key``, ``first`` and ``second`` (places of the tokens) and ``n_bytes``.

    Tokens are linked if they overlap, by ``n_bytes``; with ``shared_groups``,
    if they share a group, and ``n_bytes`` is NULL. A very long text without
    common ends is one group, whose links grow with the square of its length.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_path, piece_path)
        for batch in in_parts(batches):
            found = aligner.align([t or "" for t in batch.column(1).to_pylist()])
            starts = [np.searchsorted(t, np.arange(batch.num_rows)) for t in found.texts]
            for a, b, shared in product(*found.group_incidence()) if shared_groups else found.overlaps():
                owner = found.texts[0][a]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(owner)), pa.array(a - starts[0][owner]), pa.array(b - starts[1][owner]),
                    pa.nulls(len(a), pa.int64()) if shared_groups else pa.array(shared, pa.int64()),
                ], names=[key, "first", "second", "n_bytes"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, first long, second long, n_bytes long")


_COUNTS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "n_group_links": "long", "groups_sha256": "string"}
#: ``pairs`` are places in the block's lists, which stand in the block's first row only.
_LINKED = {"pairs": "array<int>", "times": "array<int>", "block": "long"}
_LISTS = {"first": "array<int>", "second": "array<int>", "docs": "array<int>"}


class _Block:
    """Rows of documents that share one list of pairs."""

    def __init__(self, name: int, spread: int) -> None:
        self.name, self.keys, self.bytes, self._spread = name, [], 0, spread
        self._counts: list[list] = []
        self._links: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, keys: pa.Array, texts: list[str], aligner: Aligner) -> None:
        count, found = len(texts), aligner.align(texts)
        (first, second), (owner, _) = found.ids, found.texts
        keyed = [(owner[a] * aligner.spread + first[a]) * aligner.spread + second[b] for a, b, _ in found.overlaps()]
        keyed, times = np.unique(np.concatenate([*keyed, np.empty(0, np.int64)]), return_counts=True)
        linked, pair = np.divmod(keyed, aligner.spread**2)
        self._links.append((np.bincount(linked, minlength=count), pair, times))
        tokens, partners = found.group_incidence()
        digests = [hashlib.sha256(w).hexdigest() if w else "" for w in aligner.written_groups(found, count)]
        self._counts.append([
            *(np.bincount(t, minlength=count) for t in found.texts),
            np.bincount(owner[np.unique(found.groups[0], return_index=True)[1]], minlength=count),
            np.bincount(linked, times, count), np.bincount(owner, np.diff(partners.starts)[tokens.columns], count), digests,
        ])
        self.keys.append(keys)
        self.bytes += sum(map(len, texts))

    def rows(self, names: list[str]) -> pa.RecordBatch:
        sizes, pair, times = (np.concatenate(c) for c in zip(*self._links))
        listed, at, docs = np.unique(pair, return_inverse=True, return_counts=True)
        starts = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        rest = [None] * (len(sizes) - 1)
        counts = [np.concatenate(c) for c in list(zip(*self._counts))[:-1]]
        return pa.RecordBatch.from_arrays([
            pa.concat_arrays(self.keys), *(pa.array(c.astype(np.int64)) for c in counts), pa.array([d for c in self._counts for d in c[-1]]),
            *(pa.ListArray.from_arrays(starts, pa.array(v, pa.int32())) for v in (at, times)),
            pa.array([self.name] * len(sizes), pa.int64()),
            pa.array([listed // self._spread, *rest], pa.list_(pa.int32())),
            pa.array([listed % self._spread, *rest], pa.list_(pa.int32())), pa.array([docs, *rest], pa.list_(pa.int32())),
        ], names=names)


def _sums(pairs: pa.ListArray, times: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """The product of the matrix of rows and pairs with one value for each pair."""
    running = np.append(0, np.cumsum(values[pairs.flatten().to_numpy()] * times.flatten().to_numpy().astype(np.int64)))
    ends = np.cumsum(pairs.value_lengths().to_numpy())
    return running[ends] - running[np.append(0, ends[:-1])]


def align_tokens(
    docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers fit together in every whole text.

    Returns ``key``; the tokens ``n_a`` (byte-level) and ``n_b``
    (SentencePiece); ``n_groups`` between common ends; ``n_links`` between
    tokens that overlap and ``n_group_links`` between those that share a group;
    ``n_best``, the links whose pair of ids stands in as many documents as any
    pair of the same byte-level id; ``count_sum``, the documents of each link's
    pair, added up; and ``groups_sha256``, a digest of the ids of all groups.
    ``token_links`` gives the links themselves.

    NULL and empty texts, and those that either tokenizer changes, have no
    tokens: all numbers are 0 and the digest is empty. Special tokens inside
    texts are plain text. Rows with equal keys are all returned. The default
    tokenizers are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names.
    """
    made = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in (_COUNTS | _LINKED | _LISTS).items()))
    names = [key, *_COUNTS, *_LINKED, *_LISTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, name = Aligner(byte_path, piece_path), TaskContext.get().partitionId() << 32
        block = _Block(name, aligner.spread)
        for batch in in_parts(batches):
            if batch.num_rows:
                block.add(batch.column(0), [t or "" for t in batch.column(1).to_pylist()], aligner)
            if block.bytes >= BLOCK_BYTES:
                yield block.rows(names)
                name += 1
                block = _Block(name, aligner.spread)
        if block.keys:
            yield block.rows(names)

    aligned = written(docs.select(key, text).mapInArrow(run, StructType([docs.schema[key], *made.fields])), "aligned")
    listed = aligned.where("docs IS NOT NULL").select("block", F.posexplode(F.arrays_zip(*_LISTS)).alias("at", "of")).select("block", "at", "of.*")
    counts = listed.groupBy("first", "second").agg(F.sum("docs").alias("docs"))
    highest = F.max("docs").over(Window.partitionBy("first"))
    counts = counts.withColumn("best", (F.col("docs") == highest).cast("long"))
    counted = listed.drop("docs").join(counts.hint("rebalance"), ["first", "second"]).select(F.col("block").alias("in_block"), "at", "docs", "best")
    results = {name: kind for name, kind in _COUNTS.items() if name != "groups_sha256"} | {
        "n_best": "long", "count_sum": "long", "groups_sha256": "string"
    }

    def finish(rows: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["at"].to_numpy())
        pairs, times = rows["pairs"].combine_chunks(), rows["times"].combine_chunks()
        sums = {new: pa.array(_sums(pairs, times, counts[old].to_numpy()[order])) for new, old in (("n_best", "best"), ("count_sum", "docs"))}
        return pa.table({key: rows[key], **{name: sums[name] if name in sums else rows[name] for name in results}})

    schema = StructType([docs.schema[key], *StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in results.items())).fields])
    return aligned.drop(*_LISTS).groupBy("block").cogroup(counted.groupBy("in_block")).applyInArrow(finish, schema)
