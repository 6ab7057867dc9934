"""Allow or block URLs by host and path rules and a list of unwanted site names.

Rules and names are kept in a sorted array of 64-bit digests that each task
maps from a file. URLs are looked up by vectorised binary search, and every
hit is confirmed on the stored string, so equal digests of different strings
never decide a URL.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Mapping

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from revlens.llm.texts import with_results

#: Host and path prefix to verdict. A rule covers its host and all subdomains.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Host labels of sites that no rule needs to name: advertising, gambling, pills, adult pages.
UNWANTED_LABELS = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")

#: Most bytes of rules and names: the array is broadcast.
MAX_LIST_BYTES = 256 << 20


def pack_digests(entries: Iterable[str]) -> bytes:
    """Entries as one block: their number, sorted digests, offsets and the strings in that order."""
    keyed = sorted((xxhash.xxh64_intdigest(s), s) for s in {e.encode() for e in entries})
    ends = np.cumsum([0, *(len(s) for _, s in keyed)], dtype=np.int64)
    block = (
        np.int64(len(keyed)).tobytes()
        + np.array([d for d, _ in keyed], np.uint64).tobytes()
        + ends.tobytes()
        + b"".join(s for _, s in keyed)
    )
    if len(block) > MAX_LIST_BYTES:
        raise ValueError(f"The list takes {len(block)} bytes; at most {MAX_LIST_BYTES} can be sent to every task")
    return block


class DigestArray:
    """Membership of strings in a packed list, read through a memory-mapped file."""

    def __init__(self, block: bytes) -> None:
        with tempfile.TemporaryFile() as file:  # has no name and goes with the process
            file.write(block)
            file.flush()
            self._data = np.memmap(file, np.uint8, "r")
        count = int(self._data[:8].view(np.int64)[0])
        self._digests = self._data[8 : 8 + 8 * count].view(np.uint64)
        self._ends = self._data[8 + 8 * count : 16 + 16 * count].view(np.int64)
        self._strings = self._data[16 + 16 * count :]

    def contains(self, keys: list[str]) -> np.ndarray:
        """Whether each key is in the list."""
        raw = [k.encode("utf-8", "surrogatepass") for k in keys]
        digests = np.fromiter(map(xxhash.xxh64_intdigest, raw), np.uint64, len(raw))
        at = np.searchsorted(self._digests, digests)
        found = np.zeros(len(raw), bool)
        for i in np.flatnonzero(at < len(self._digests)):
            j = at[i]
            while not found[i] and j < len(self._digests) and self._digests[j] == digests[i]:
                found[i] = self._strings[self._ends[j] : self._ends[j + 1]].tobytes() == raw[i]
                j += 1
        return found


def split_url(url: str) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    _, mark, rest = url.partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), slash + path


def host_suffixes(host: str) -> list[str]:
    """The host itself and the domains it lies in: a.b.c, b.c, c."""
    labels = host.split(".")
    return [".".join(labels[i:]) for i in range(len(labels))]


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str] = URL_RULES,
    unwanted_labels: Iterable[str] = UNWANTED_LABELS,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """``key``, host, path, rule and verdict of every URL.

    The longest rule that fits gives the verdict. Without one, a URL is
    blocked if a label of its host is unwanted, and else allowed. A NULL URL
    or one without ``://`` has an empty host and path and is allowed.
    """
    rules = dict(rules)
    path_lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    # Rules contain a slash and labels can't, so one list holds both.
    block = pages.sparkSession.sparkContext.broadcast(pack_digests([*rules, *unwanted_labels]))

    def start():
        listed = DigestArray(block.value)

        def judge(urls: list[str]) -> list[tuple]:
            parts = [split_url(u) for u in urls]
            keys, owner = [], []
            for i, (host, path) in enumerate(parts):
                fitting = {s + path[:n] for s in host_suffixes(host) for n in path_lengths if len(path) >= n}
                fitting.update(host.split("."))
                keys += fitting
                owner += [i] * len(fitting)
            best, unwanted = [None] * len(urls), [False] * len(urls)
            for k in np.flatnonzero(listed.contains(keys)):
                i, name = owner[k], keys[k]
                if "/" not in name:
                    unwanted[i] = True
                elif best[i] is None or len(name) > len(best[i]):
                    best[i] = name
            return [
                (host, path, rule, rules[rule] if rule else "block" if bad else "allow")
                for (host, path), rule, bad in zip(parts, best, unwanted)
            ]

        return judge

    results = {"host": "string", "path": "string", "rule": "string", "verdict": "string"}
    return with_results(pages, [key], url, results, start)
