"""Encoding equals the tiktoken library; decoding gives the text back."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from periodlens.llm import byte_pairs
from periodlens.llm.byte_pairs import WORDS, Encoder, MergeReplay, default_ranks, encode_documents, token_digests

TEXTS = [
    None,
    "",
    " ",
    "plain words, and 123 numbers don't hurt\n\n  indented\t\ttabs  ",
    "Größe naïve 東京 emoji 👩‍👩‍👧   zero​width \x00 nul",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaa aaaa aaa ababababababab",
    "plain words, and 123 numbers don't hurt\n\n  indented\t\ttabs  ",
    "x" * 30_000 + " " * 5_000 + "word " * 20_000,
]


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return default_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def test_random_words_equal_the_library(ranks, reference):
    rng = random.Random(7)
    letters = ["the", "ing", "a", "b", "th", "er", " ", "é", "0", "\n", "'s", "Z", "東"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3000)]
    packed = Encoder(ranks).encode(texts)
    for text, ids in zip(texts, packed, strict=True):
        assert unpacked(ids) == reference.encode_ordinary(text)


def unpacked(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


@pytest.mark.parametrize("long_word", [0, 64])
def test_merge_order_within_a_word(monkeypatch, long_word):
    """A merge can make a pair whose own merge ranks lower, and places of one
    merge can overlap; both ways to encode a word must respect that."""
    monkeypatch.setattr(byte_pairs, "LONG_WORD", long_word)
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 300, b"ab": 301, b"xab": 302, b"cc": 303}
    library = tiktoken.Encoding("small", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    words = {"".join(rng.choices("abcx", k=rng.randrange(1, 14))) for _ in range(2000)} - {"abc", "ab", "xab", "cc"}
    got = MergeReplay(ranks).encode([word.encode() for word in words])
    assert [unpacked(ids) for ids in got] == [library.encode_ordinary(word) for word in words]


def test_digests(make_docs, ranks, reference):
    docs = make_docs(list(enumerate(TEXTS)) + [(None, "no key")])
    got = {row.doc_id: row for row in token_digests(docs, ranks).collect()}
    assert len(got) == len(TEXTS) + 1
    for key, text in [*enumerate(TEXTS), (None, "no key")]:
        ids = reference.encode_ordinary(text or "")
        assert got[key].n_tokens == len(ids)
        assert got[key].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert got[key].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(make_docs, ranks):
    assert encode_documents(make_docs([]), ranks).collect() == []
