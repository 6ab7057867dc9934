"""Find the words of documents that repeat a benchmark.

A benchmark item is contained in a document where a window of its consecutive
words stands in the document word for word. The join is prefix-filtered: the
words of a window are ordered by how rare they are over all documents, and as
every word of a window must be there, its rarest word is the only prefix that
needs joining. A document's word meets the few windows whose rarest word it
is; the word's place in the window bounds where the window would begin and
end, and only what fits into the document is compared word by word.

The benchmark is read in blocks of bounded size, each sent to all tasks, so
its own size doesn't matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import plain_words, with_results

WINDOW_WORDS = 10
#: Benchmark words in a block; a task holds about 200 bytes for each.
BLOCK_WORDS = 500_000


def item_blocks(items: DataFrame, item: str, text: str, size: int = BLOCK_WORDS) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items as (id as text, words), in blocks of about ``size`` words; a longer item is a block of its own."""
    block, held = [], 0
    for name, content in items.select(F.col(item).cast("string"), text).toLocalIterator():
        words = plain_words(content or "")
        if not words or name is None:
            continue
        if block and held + len(words) > size:
            yield block
            block, held = [], 0
        block.append((name, words))
        held += len(words)
    if block:
        yield block


def document_frequencies(docs: DataFrame, words: set[bytes], text: str) -> dict[bytes, int]:
    """In how many of all documents each of ``words`` stands."""
    sought = docs.sparkSession.sparkContext.broadcast(words)

    def start():
        return lambda texts: [([w.decode("utf-8", "surrogatepass") for w in sought.value.intersection(plain_words(t))],) for t in texts]

    found = with_results(docs, [], text, {"found": "array<string>"}, start)
    counts = found.select(F.explode("found").alias("word")).groupBy("word").count()
    return {r["word"].encode("utf-8", "surrogatepass"): r["count"] for r in counts.toLocalIterator()}


def windows_by_rarest_word(
    block: list[tuple[str, list[bytes]]], frequency: dict[bytes, int], size: int
) -> dict[bytes, dict[tuple[int, tuple[bytes, ...]], list[str]]]:
    """Rarest word to (its place, window) to the items that hold the window."""
    index: dict = defaultdict(lambda: defaultdict(list))
    for name, words in block:
        length = min(size, len(words))
        for begin in range(len(words) - length + 1):
            window = tuple(words[begin : begin + length])
            place = min(range(length), key=lambda i: (frequency.get(window[i], 0), window[i]))
            if name not in index[window[place]][place, window]:
                index[window[place]][place, window].append(name)
    return {word: dict(windows) for word, windows in index.items() if frequency.get(word)}


def match_block(docs: DataFrame, index: dict, key: str, text: str) -> DataFrame:
    """Per document: its number of words, the places of hit words and the items found."""
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def start():
        index = sent.value

        def match(texts: list[str]) -> list[tuple]:
            rows = []
            for t in texts:
                words = plain_words(t)
                hit, items = set(), set()
                if not index.keys().isdisjoint(words):
                    for at, word in enumerate(words):
                        for (place, window), names in index.get(word, {}).items():
                            begin = at - place
                            end = begin + len(window)
                            if begin >= 0 and end <= len(words) and tuple(words[begin:end]) == window:
                                hit.update(range(begin, end))
                                items.update(names)
                rows.append((len(words), sorted(hit), sorted(items)))
            return rows

        return match

    return with_results(docs, [key], text, {"n_words": "long", "hit_words": "array<int>", "items": "array<string>"}, start)


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``key``, ``n_words``, ``hit_words`` (places from 0) and ``items`` (sorted ids as text) of every document.

    A window is ``window_words`` consecutive words of an item; an item with
    fewer words is one window. Words are compared in lower case without
    punctuation. NULL and empty texts have no words; an item without words or
    id is never found.
    """
    matched = None
    for block in item_blocks(benchmark, item, item_text):
        frequency = document_frequencies(docs, {w for _, words in block for w in words}, text)
        found = match_block(docs, windows_by_rarest_word(block, frequency, window_words), key, text)
        matched = found if matched is None else matched.join(
            found.select(key, F.col("hit_words").alias("more_words"), F.col("items").alias("more_items")), key
        ).select(
            key, "n_words",
            F.array_sort(F.array_union("hit_words", "more_words")).alias("hit_words"),
            F.array_sort(F.array_union("items", "more_items")).alias("items"),
        )
    return match_block(docs, {}, key, text) if matched is None else matched


def summarise_hits(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts and a digest of what ``find_benchmark_words`` found in each document."""
    return found.select(
        key,
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
