"""Exact token counts at every prefix of a text, for one SentencePiece BPE model.

No piece of such a model goes on from a letter into the next space, so a text
is the sum of its words: the count at the end of a word is the count at the
end of the word before plus the word's own tokens. Each distinct word is
encoded once. Inside a word, the count at each character follows from the
shorter prefixes: exactly one piece can end there that the encoder would put
after the last piece of what stands before it. So any question about
truncation or a token budget is answered without encoding the text again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from revlens.llm.texts import Reused, with_results

SPACE = "▁"  # stands for a space in pieces
KEPT_WORDS = 300_000  # takes up to 110 MB in each task


class PrefixCounter:
    """Token counts of prefixes under the model at ``path``."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._pieces = {self._model.id_to_piece(i) for i in range(self._model.get_piece_size())}
        self._longest = max(map(len, self._pieces))
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self._pieces):
            raise ValueError("This model has pieces that reach over the end of a word")
        self._words = Reused(self._count, KEPT_WORDS)
        self._follows = lru_cache(100_000)(self._check_follows)

    def words(self, text: str) -> list[str]:
        """The text in parts that are encoded on their own, each with the spaces before it."""
        return re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)) if text else []

    def counts(self, words: list[str]) -> np.ndarray:
        """Tokens of the text up to the end of each word."""
        return np.cumsum(np.fromiter(map(self._words.__getitem__, words), np.int64, len(words)))

    def _count(self, word: str) -> int:
        # The encoder puts a space before each text itself, but none before an empty one.
        return len(self._model.encode(word[1:])) or 1

    def inside(self, word: str) -> list[int]:
        """Tokens of the first 0, 1, 2, ... characters of a word."""
        counts, last = [0], [""]
        for end in range(1, len(word) + 1):
            for begin in range(max(0, end - self._longest), end):
                piece = word[begin:end]
                if (end - begin == 1 or piece in self._pieces) and self._follows(last[begin], piece):
                    counts.append(counts[begin] + len(self._as_pieces(piece)))
                    last.append(piece)
                    break
        return counts

    def longest_within(self, words: list[str], counts: np.ndarray, budget: int) -> int:
        """Most characters from the start of the text that take no more than ``budget`` tokens."""
        whole = int(np.searchsorted(counts, budget, "right"))
        done = sum(map(len, words[:whole]))
        if whole < len(words):
            before = int(counts[whole - 1]) if whole else 0
            done += max(i for i, n in enumerate(self.inside(words[whole])) if before + n <= budget)
        return max(0, done - 1)  # less the space that the encoder puts before the text

    def _as_pieces(self, piece: str) -> list[str]:
        return [piece] if piece in self._pieces else [f"<0x{b:02X}>" for b in piece.encode()]

    def _check_follows(self, before: str, piece: str) -> bool:
        """Whether the encoder leaves the two pieces as they are when they meet."""
        found = self._model.encode("\n" + before + piece, out_type=str)[2:]  # a line break joins no piece
        return found == (self._as_pieces(before) if before else []) + self._as_pieces(piece)


def count_tokens(
    docs: DataFrame,
    model_path: str | None = None,
    budget: int = 4096,
    keep_prefixes: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Bytes and tokens of every whole text, and where a token budget ends it.

    ``fits_chars`` is the most characters from the start of the text that
    take no more than ``budget`` tokens. ``keep_prefixes`` adds the arrays
    ``prefix_chars`` and ``prefix_tokens``: the count at the end of each word.
    A NULL text counts as empty. The default model is ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names.
    """
    def start():
        counter = PrefixCounter(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

        def count(texts: list[str]) -> list[tuple]:
            rows = []
            for t in texts:
                words = counter.words(t)
                counts = counter.counts(words)
                total = int(counts[-1]) if len(counts) else 0
                fits = len(t) if total <= budget else counter.longest_within(words, counts, budget)
                row = (len(t.encode("utf-8", "surrogatepass")), total, total > budget, fits)
                if keep_prefixes:
                    row += (np.cumsum([len(w) for w in words], dtype=np.int32) - 1, counts)
                rows.append(row)
            return rows

        return count

    results = {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean", "fits_chars": "long"}
    if keep_prefixes:
        results |= {"prefix_chars": "array<int>", "prefix_tokens": "array<long>"}
    return with_results(docs, [key], text, results, start)
