"""Token counts and BPE against the tokenizer libraries, on whole texts."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from revlens.llm.chunked_bpe import chunks, encode_texts
from revlens.llm.token_counts import PrefixCounter, count_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")

# Made up for the test: odd spacing, scripts, combining marks, special strings and very long words.
ODD = [
    None, "", " ", "  ", "a  b ", "a\nb\x0bc\x0cd\x00e", "▁a ▁", "<s> </s> <unk> <0x0A>", "日本語テキスト", "é é ﬁ",
    "x" * 3000, "<|endoftext|>a <|ENDOFTEXT|> b<|startoftext|>", "Σας ΟΔΟΣ", "a̸ ̸b c\x85d\x1ce\u3000f", "½é² x_y-z1é ǅ ª",
    "it's we'LL 'S 12a3", "It was the best of times, it was the worst of times. " * 120,
]


def random_texts(count):
    random.seed(3)
    return ["".join(random.choice("ab 'sthe\n\t日é́\x0b.,3 ſ<|>") for _ in range(random.randrange(60))) for _ in range(count)]


def test_counts_are_the_library_s(make_docs):
    texts = ODD + random_texts(300)
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    got = {r["doc_id"]: r for r in count_tokens(make_docs(texts), budget=20, keep_prefixes=True).collect()}
    for i, text in enumerate(t or "" for t in texts):
        row, want = got[i], len(model.encode(text))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), want, want > 20), repr(text)
        for chars, tokens in list(zip(row["prefix_chars"], row["prefix_tokens"]))[:8]:
            assert chars == 0 or tokens == len(model.encode(text[:chars])), repr(text)
        if len(text) < 200:
            assert row["fits_chars"] == max(n for n in range(len(text) + 1) if len(model.encode(text[:n])) <= 20), repr(text)


def test_counts_inside_words():
    counter = PrefixCounter(os.path.join(FOLDER, "piece_bpe_32k.model"))
    for word in ("▁theansherontion", "▁▁▁été日本", "▁a\n\nthe-12345"):
        want = [len(counter._model.encode(word[1:n])) for n in range(2, len(word) + 1)]
        assert counter.inside(word)[2:] == want


def test_encoding_is_the_library_s_and_decodes(make_docs):
    texts = ODD + random_texts(600)
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    got = {r["doc_id"]: r for r in encode_texts(make_docs(texts), keep_tokens=True).collect()}
    for i, text in enumerate(t or "" for t in texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert np.frombuffer(got[i]["token_ids"], "<u4").tolist() == ids, repr(text)
        assert got[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest(), repr(text)


def test_no_documents(make_docs):
    nothing = make_docs(["a"]).where("false")
    assert count_tokens(nothing).count() == 0
    assert encode_texts(nothing).count() == 0


def test_chunks_of_unbroken_text_are_one_word():
    text = bytes(random.Random(1).choices(b"abcdefgh", k=2_000_000))
    assert [c for c in chunks(text) if c] == [text]
    assert b"".join(chunks(text + b" " + text)) == text + b" " + text
