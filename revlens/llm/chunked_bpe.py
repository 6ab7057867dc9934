"""BPE encoding and decoding that encodes repeated content once.

A rolling hash over the bytes cuts texts into chunks, so equal passages give
equal chunks wherever they stand. A chunk seen before gives its stored tokens;
a new one is put together from words, of which only new ones are encoded. A
border may cut a word: the parts on both sides are joined up to the next white
space and encoded again, after which the tokens are exactly those of the whole
text, as this kind of tokenizer drops white space before it merges anything.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterable
from unicodedata import is_normalized

import numpy as np
from pyspark.sql import DataFrame

from revlens.llm.texts import Reused, with_results

KEPT_WORDS = 200_000  # takes up to 110 MB in each task
KEPT_CHUNKS = 8_000  # takes up to 30 MB in each task
CHUNK_BYTES = 512  # mean length of a chunk, a power of 2
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
_RUNS = re.compile(r"[^\W\d_]+|[\W\d_]+")
#: Byte-level vocabularies write a byte as its Latin-1 character, or from U+0100 on if that can't be printed.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_AS_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def chunk_borders(data: bytes, mean: int = CHUNK_BYTES) -> list[int]:
    """Places where the hash of the 16 bytes before has its low bits zero, and both ends."""
    rolled = _GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):
        rolled[step:] = rolled[step:] + rolled[:-step] * np.uint32(pow(0x01000193, step, 1 << 32))
    # The lowest bits of such a sum depend on few bits of the input; the highest depend on all.
    inner = np.flatnonzero(rolled[15:-1] < np.uint32((1 << 32) // mean)) + 16
    return [0, *inner.tolist(), len(data)]


def chunks(data: bytes) -> list[bytes]:
    """The text cut at its borders, with each cut word whole and on its own."""
    borders = chunk_borders(data)
    found, cut_word = [], []
    for begin, end in zip(borders, borders[1:]):
        chunk = data[begin:end]
        head = b"" if chunk[:1].isspace() else chunk.split(None, 1)[0] if chunk else b""
        cut_word.append(head)
        if rest := chunk[len(head):]:
            tail = b"" if rest[-1:].isspace() else rest.rsplit(None, 1)[-1]
            found += [b"".join(cut_word), rest[: len(rest) - len(tail)]]
            cut_word = [tail]
    return [*found, b"".join(cut_word)]


class ReusingEncoder:
    """Encodes and decodes texts with the tokenizer at ``path``.

    What it keeps for a word or chunk is the ids as little-endian 32-bit
    integers, and the decoded tokens, each with a space after it.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = Reused(self._encode_word, KEPT_WORDS)
        self._chunks = Reused(self._encode_chunk, KEPT_CHUNKS)
        for probe in ("One's \ntwo, 3é", "thé#x <|endoftext|>b"):
            ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
            decoded = self._tokenizer.decode(ids, skip_special_tokens=False)
            if self.encode(probe.encode()) != (_packed(ids), decoded.encode()):
                raise ValueError("Only tokenizers that drop case and white space and don't join tokens are supported")

    def encode(self, data: bytes) -> tuple[bytes, bytes]:
        """Ids as little-endian 32-bit integers, and the decoded text in UTF-8."""
        # Special tokens are lower-case: one that isn't must not become one.
        ids, decoded = _joined(map(self._chunks.__getitem__, chunks(data if b"<|" in data else data.lower())))
        return ids, decoded[:-1]

    def _encode_chunk(self, body: bytes) -> tuple[bytes, bytes]:
        return _joined(map(self._words.__getitem__, body.split()))

    def _encode_word(self, data: bytes) -> tuple[bytes, bytes]:
        word = data.decode("utf-8", "surrogatepass")
        plain = "'" not in word and "<|" not in word and word == word.lower() and is_normalized("NFC", word)
        if plain and word.isalpha():  # needs no normalising or splitting
            ids = [t.id for t in self._tokenizer.model.tokenize(data.decode("latin-1").translate(_AS_LETTERS))]
        elif plain and len(runs := _RUNS.findall(word)) > 1:  # no token holds both letters and others
            return _joined([self._words[r.encode()] for r in runs])
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        decoded = self._tokenizer.decode(ids, skip_special_tokens=False)
        return _packed(ids), decoded.encode() + b" " if ids else b""


def _joined(parts: Iterable[tuple[bytes, bytes]]) -> tuple[bytes, bytes]:
    ids, decoded = tuple(zip(*parts)) or ((), ())
    return b"".join(ids), b"".join(decoded)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    keep_tokens: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Token count of every whole text, with digests of its ids and of the decoded text.

    ``keep_tokens`` adds the ids themselves as ``token_ids``: little-endian
    unsigned 32-bit integers. No special tokens are added;
    their strings inside texts are special tokens. A NULL text counts as
    empty. The default tokenizer is ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    def start():
        encoder = ReusingEncoder(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

        def encode(texts: list[str]) -> list[tuple]:
            rows = []
            for t in texts:
                ids, decoded = encoder.encode(t.encode("utf-8", "surrogatepass"))
                row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())
                rows.append(row + ((ids,) if keep_tokens else ()))
            return rows

        return encode

    results = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    if keep_tokens:
        results |= {"token_ids": "binary"}
    return with_results(docs, [key], text, results, start)
