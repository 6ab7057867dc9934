"""Near-duplicates, repeated passages and components against brute force on small texts."""

import random
from itertools import combinations

from revlens.llm.components import connected_components
from revlens.llm.near_duplicates import group_near_duplicates
from revlens.llm.repeated_passages import remove_repeats


def grouped(edges, nodes):
    part = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(part[a], part[b])
            changed |= part[a] != low or part[b] != low
            part[a] = part[b] = low
    return part


def edited_copies(count):
    """Copies of one text with different edits: like the original, less like each other. Made up for the test."""
    random.seed(8)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words)]
    for _ in range(count):
        copy = list(words)
        for at in random.sample(range(0, 200, 10), 4):
            copy[at] = f"e{random.random()}"
        texts.append(" ".join(copy))
    return texts


def test_copies_without_their_original_are_one_group(make_docs):
    texts = edited_copies(600)[1:]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    want = grouped(links, range(len(texts)))
    assert len(set(want.values())) < 60
    assert {r["doc_id"]: r["component_id"] for r in group_near_duplicates(make_docs(texts)).collect()} == want


def test_groups_match_brute_force(make_docs):
    texts = [None, "", " ", "One two", "one  TWO", "two one", "a b c d e", "a b c d e f", "a a a a a a a a", "a a a a a"]
    texts += [f"only here {i} " + " ".join(str(i * j) for j in range(30)) for i in range(40)] + edited_copies(60) + ["a b c d e"] * 20
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        size = min(5, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    want = grouped(links, range(len(texts)))
    for r in group_near_duplicates(make_docs(texts)).collect():
        i = r["doc_id"]
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), want[i], want[i] == i), texts[i]


def test_nothing_to_group(make_docs):
    for texts in ([None, ""], ["all different", "texts here"]):
        assert group_near_duplicates(make_docs(texts)).where("kept").count() == 2
    assert group_near_duplicates(make_docs(["a"]).where("false")).count() == 0


def test_components_of_paths_and_random_graphs(spark):
    random.seed(4)
    path = random.sample(range(1000), 300)
    edges = [*zip(path, path[1:]), *((random.randrange(1000, 1400), random.randrange(1000, 1400)) for _ in range(200)), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7))
    want = grouped(edges, {n for e in edges for n in e})
    assert {r["id"]: r["component"] for r in found.collect()} == {n: c for n, c in want.items() if n != c}


def test_repeats_match_brute_force(make_docs):
    random.seed(6)
    passage = [f"p{i}" for i in range(70)]
    texts = [None, "", "too short", " ".join(passage), " \n".join(passage), "x " * 120, "x " * 60]
    for _ in range(40):
        begin = random.randrange(15)
        own = [str(random.random()) for _ in range(random.randrange(40))]
        texts.append(" ".join(own + passage[begin : begin + begin + random.randrange(45, 60)] + own[::-1] + ["É", "x"]))
    earlier = set()
    got = {r["doc_id"]: r for r in remove_repeats(make_docs(texts), carry="source").collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[at : at + 50]) for at in range(len(words) - 49)]
        gone = {w for at, window in enumerate(windows) if window in earlier for w in range(at, at + 50)}
        earlier |= set(windows)
        rest = " ".join(w for at, w in enumerate(words) if at not in gone) if gone else text
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["rest"], got[i]["source"]) == (len(words), len(gone), rest, "made-up")
    assert sum(r["n_removed"] > 0 for r in got.values()) > 20
