"""Removed bytes against a plain search for every window."""

import random
from collections import Counter

import numpy as np
import pytest

from periodlens.llm import repeated_passages as rp
from periodlens.llm import tables
from periodlens.llm.repeated_passages import LENGTH, remove_repeats


def plain_removal(texts, length=LENGTH):
    texts = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append((sum(gone), bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return out


def made_up_texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh é", k=rng.randrange(2, 9))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, copy, twice = prose(150), prose(200), prose(90)
    texts = [None, "", "short", prose(300), copy, copy, twice + " " + prose(50) + twice, "x" * 399, "y" * 400, "z" * 401]
    texts += ["ab" * 600, "period " * 400, "x" * 3000]
    texts += [prose(rng.randrange(60)) + passage + prose(rng.randrange(60)) for _ in range(20)]
    texts += [passage[rng.randrange(300) :][: rng.randrange(390, 700)] + prose(20) for _ in range(20)]
    for _ in range(10):
        edited = list(copy)
        edited[rng.randrange(len(copy))] = "#"
        texts.append("".join(edited))
    exact = prose(80)[:400]
    return [*texts, "1" + exact + "2", "3" + exact + "4", "5" + exact[:-1] + "6"]


@pytest.mark.parametrize("settings", [{}, {"SHARD_RUNS": 3, "SHARD_BYTES": 4000, "PIECE": 700}])
def test_removal(make_docs, monkeypatch, settings):
    """With the second settings, texts span pieces and strings span shards."""
    for name, value in settings.items():
        monkeypatch.setattr(rp, name, value)
        monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    texts = made_up_texts()
    rows = [*enumerate(texts), (None, texts[3][:500]), (4, "a key that repeats")]
    got = remove_repeats(make_docs(rows)).collect()
    found = sorted((str(r.doc_id), r.n_bytes, sum(p.end - p.start for p in r.removed), bytes(r.left_over)) for r in got)
    expected = plain_removal([text for _, text in rows])
    assert found == sorted((str(key), len((text or "").encode()), *e) for (key, text), e in zip(rows, expected, strict=True))


@pytest.mark.parametrize("length", [40, 101, 200, 256])
def test_other_lengths(make_docs, length):
    texts = made_up_texts()
    got = remove_repeats(make_docs(enumerate(texts)), length=length).collect()
    found = [(sum(p.end - p.start for p in r.removed), bytes(r.left_over)) for r in sorted(got, key=lambda r: r.doc_id)]
    assert found == plain_removal(texts, length)


def test_stretches_of_few_words_stay(make_docs):
    few, many = "longer " * 9 + "words", "a bc " * 9 + "def"
    texts = [f"{i} {few} {i} {many} {i}" for i in range(2)]
    got = remove_repeats(make_docs(enumerate(texts)), length=40, least_words=12).collect()
    left = sorted(bytes(row.left_over).decode() for row in got)
    assert left == [f"{i} {few} {i}{i}" for i in range(2)]


def test_copies_are_searched_once(make_docs, monkeypatch):
    """However many copies a text has, a shard holds each of its runs once."""

    def search_different(batches, length):
        batches = list(batches)
        runs = [run for batch in batches for run in zip(*(column.to_pylist() for column in batch.columns[:-1]), strict=True)]
        assert len(runs) == len(set(runs))
        yield from rp.search_shards(iter(batches), length)

    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh ", k=1500))
    texts = [text] * 50 + [text[:700] + "#" + text[701:]]
    expected = plain_removal(texts)
    monkeypatch.setattr(rp, "search_shards", search_different)
    got = remove_repeats(make_docs(enumerate(texts))).collect()
    assert [(sum(p.end - p.start for p in r.removed), bytes(r.left_over)) for r in sorted(got, key=lambda r: r.doc_id)] == expected


def test_suffix_array():
    rng = np.random.default_rng(3)
    data = np.r_[rng.integers(97, 99, 700), np.full(900, 97), rng.integers(97, 120, 300)].astype(np.uint8)
    raw = data.tobytes()
    order = rp.suffix_array(data).tolist()
    assert sorted(order) == list(range(len(raw)))
    assert [raw[i:] for i in order] == sorted(raw[i:] for i in order)


def test_whole_characters(make_docs):
    shared = "é" * 210
    texts = ["1ä" + shared + "ü2", "3¤" + shared + "ý4"]  # the letters around share bytes with each other
    cut = remove_repeats(make_docs(enumerate(texts)), whole_characters=True).collect()
    assert sorted(bytes(r.left_over).decode() for r in cut) in (["12", "34"], ["1ä2", "3¤4"], ["1äü2", "3¤ý4"])


def test_empty_table(make_docs):
    assert remove_repeats(make_docs([])).collect() == []
