"""Token alignment against a plain walk over the tokens that the two libraries give."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revlens.llm.token_alignment import align_tokens, token_links

# Made up for the test: special tokens, byte-like pieces, a changed character, and long runs.
TEXTS = [
    None, "", " ", "a", "Hello world, unbelievable tokenisation!", "naïve café 漢字かな 🎉🎉 \n\n\t x", "<|endoftext|> and </s> <0x0A>",
    "a▁b", "x" * 3000, " " * 6000 + "end", "12345 6789 don't I'LL", "Hello world, unbelievable tokenisation!", "word " * 2000 + "déjà vu",
]


def walked():
    """For each text, the ids of both tokenizers, their last bytes and the links between places; None without tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    for text in TEXTS:
        if not text or "▁" in text:
            yield None
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        # One character stands for each byte in these tokens.
        ends_a = list(accumulate(len(first.id_to_token(i)) for i in a))
        ends_b = list(accumulate(1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b))
        links, i, j, begin = [], 0, 0, 0
        while i < len(a):
            end = min(ends_a[i], ends_b[j])
            links.append((i, j, end - begin))
            begin, i, j = end, i + (ends_a[i] == end), j + (ends_b[j] == end)
        yield a, b, ends_a, ends_b, links


def test_alignment_matches_a_plain_walk(make_docs):
    want = list(walked())
    counts = Counter(pair for w in want if w for pair in {(w[0][i], w[1][j]) for i, j, _ in w[4]})
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a in {a for a, _ in counts}}
    rows = {r["doc_id"]: r for r in align_tokens(make_docs(TEXTS)).collect()}
    assert len(rows) == len(TEXTS)
    for i, found in enumerate(want):
        r = rows[i]
        if not found:
            assert [r[c] for c in r.asDict() if c != "doc_id"] == [0] * 7 + [""]
            continue
        a, b, ends_a, ends_b, links = found
        groups, pairs = [], 0
        for begin, end in zip([0, *(common := sorted({*ends_a} & {*ends_b}))], common):
            x, y = ([str(t) for t, e in zip(ids, ends) if begin < e <= end] for ids, ends in ((a, ends_a), (b, ends_b)))
            groups.append(",".join(x) + "|" + ",".join(y))
            pairs += len(x) * len(y)
        linked = [(a[i], b[j]) for i, j, _ in links]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_group_links"]) == (len(a), len(b), len(groups), len(links), pairs)
        assert r["n_best"] == sum(counts[p] == highest[p[0]] for p in linked) and r["count_sum"] == sum(counts[p] for p in linked)
        assert r["groups_sha256"] == hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_links_of_tokens(make_docs):
    want = {(i, *link) for i, w in enumerate(walked()) if w for link in w[4]}
    assert {tuple(r) for r in token_links(make_docs(TEXTS)).collect()} == want
    shared = token_links(make_docs(TEXTS[3:5]), shared_groups=True)
    assert shared.where("n_bytes IS NOT NULL").count() == 0
    assert shared.count() == align_tokens(make_docs(TEXTS[3:5])).selectExpr("sum(n_group_links)").first()[0]


def test_nothing_to_align(make_docs):
    assert align_tokens(make_docs([None, ""])).where("n_a = 0 AND groups_sha256 = ''").count() == 2
    assert align_tokens(make_docs(["a"]).where("false")).count() == 0
