"""License scan, benchmark matching and URL filter against plain loops over words."""

import re

import pytest

from revlens.llm import decontamination
from revlens.llm.decontamination import find_benchmark_words, summarise_hits
from revlens.llm.license_scan import LICENSE_PHRASES, TemplateAutomaton, scan_licenses
from revlens.llm.texts import plain_words
from revlens.llm.url_filter import DigestArray, filter_urls, pack_digests

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_license_phrases_match_a_plain_search(make_docs):
    # Made up for the test: phrases that touch, overlap, are broken up or stand at the ends.
    texts = [
        None, "", "MIT License", "mit license mit license", "the MIT-License, and\nApache license.", "summit license",
        "Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "cc by cc by", "ÀMIT License é", "word " * 5000 + "cc by",
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    rows = {r["doc_id"]: r for r in scan_licenses(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        places = [(at, label) for phrase, label in LICENSE_PHRASES.items() for at in range(len(words))
                  if words[at : at + len(phrase.split())] == phrase.split()]
        row = rows[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["first_word"] == min((p[0] for p in places), default=None)
        assert row["last_word"] == max((p[0] for p in places), default=None)
        assert row["base_labels"] == ",".join(sorted({p[1] for p in places}))
    assert rows[6]["labels"] == "grant:mit,mit"
    assert rows[7]["labels"] == "cc-by,grant:cc-by"
    assert rows[11]["labels"] == "gpl,grant:gpl"
    assert rows[5]["score"] == 0.0 and rows[2]["score"] == 0.5 and rows[6]["score"] == 1.0


def test_templates_accept_only_exact_mandatory_wording():
    template = TemplateAutomaton("Copyright <<var;words=3>> all <<beginOptional>> (of the) <<endOptional>> rights reserved")
    for text in ("copyright all rights reserved", "Copyright 2020 A B. All rights reserved", "x copyright a all of the rights reserved y"):
        assert template.found_in(plain_words(text)), text
    for text in ("", "copyright all of rights reserved", "copyright a b c d all rights reserved", "copyright all rights"):
        assert not template.found_in(plain_words(text)), text
    for bad in ("<<beginOptional>> a", "<<other>> a", "<<beginOptional>> a <<endOptional>>"):
        with pytest.raises(ValueError):
            TemplateAutomaton(bad)


@pytest.mark.parametrize("block_words", [5, 500_000])
def test_benchmark_words_match_a_plain_search(spark, make_docs, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(decontamination.item_blocks, "__defaults__", (block_words,))
    items = [(1, "a b c d e f g h i j k"), (2, "Short one!"), (10, "a b c d e f g h i j"), (4, None), (5, " . "), (6, "the the the")]
    docs = [
        None, "", "x a B c, d e f g h i j k y", "short  ONE short one", "a b c d e f g h i", "the the the the", "one short",
        "z a b c d e f g h i j", "a b c d e f g h i j k",
    ]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = find_benchmark_words(make_docs(docs), benchmark)
    rows = {r["doc_id"]: r for r in found.collect()}
    for i, text in enumerate(docs):
        words, hit, names = words_of(text), set(), set()
        for name, item in items:
            wanted = words_of(item)
            for begin in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[begin : begin + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(name))
        assert (rows[i]["n_words"], rows[i]["hit_words"], rows[i]["items"]) == (len(words), sorted(hit), sorted(names)), text
    assert summarise_hits(found).where("contaminated").count() == 5
    assert find_benchmark_words(make_docs(docs), benchmark.where("false")).where("size(hit_words) > 0").count() == 0


def test_urls(spark):
    # Made up for the test.
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://": ("", "", None, "allow"),
        "http://WWW.Example.com/en/x?q#f": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?a/b": ("example.com", "", None, "allow"),
        "x://a.net/fr/#?": ("a.net", "/fr/", "net/fr/", "block"), "x://anet/fr/": ("anet", "/fr/", None, "allow"),
        "https://www.cheap-pills.example.org/de/1": ("www.cheap-pills.example.org", "/de/1", None, "block"),
        "https://cheap-pills.com/": ("cheap-pills.com", "/", "com/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id int, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in filter_urls(pages).collect()}
    assert got == dict(enumerate(cases.values()))


def test_equal_digests_are_told_apart(monkeypatch):
    monkeypatch.setattr("revlens.llm.url_filter.xxhash.xxh64_intdigest", lambda s: len(s))
    found = DigestArray(pack_digests(["ab", "cd", "efg"])).contains(["cd", "xy", "efg", "abcd", ""])
    assert found.tolist() == [True, False, True, False, False]


def test_time_to_find_mentions_follows_the_text(make_docs):
    """Half a million mentions: counting words anew for each would take hours."""
    row = scan_licenses(make_docs(["mit license " * 500_000])).first()
    assert (row["n_base"], row["first_word"], row["last_word"], row["n_words"]) == (500_000, 0, 999_998, 1_000_000)
