"""Leaks against a plain search over all pairs, on texts made up for the test."""

import random

import pytest

from periodlens.llm import decontamination as dc
from periodlens.llm.decontamination import OVERLAP, ItemIndex, shingles, with_leaks, words_of


def made_up():
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefg", k=rng.randrange(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary[: rng.choice([20, 400])], k=n))
    items = [f"{prose(rng.randrange(8, 60))}? {prose(rng.randrange(1, 12))}." for _ in range(150)]
    items += [items[0], "one", "only three words", "the the the the the the the", "...", "", None]
    texts = [None, "", "one", items[3].upper(), "x only three words y"]
    for _ in range(150):
        leaked = rng.choice(items[:150]).split()
        for _ in range(rng.randrange(4)):
            leaked[rng.randrange(len(leaked))] = "edited"
        texts.append(" ".join([prose(rng.randrange(400)), *leaked, prose(rng.randrange(400))]))
    return items, texts


def plain_search(items, texts):
    found = set()
    for i, item in enumerate(items):
        words = words_of(item)
        for t, text in enumerate(texts):
            there = words_of(text)
            if not words or not there:
                continue
            size = min(5, len(words))
            own = {tuple(there[k : k + size]) for k in range(len(there) - size + 1)}
            wanted = shingles(words)
            if len(wanted & own) / len(wanted) >= OVERLAP:
                found.add((t, i))
    return found


@pytest.mark.parametrize("settings", [{}, {"BLOCK": 2, "INDEX_BYTES": 3000}])
def test_leaks(spark, make_docs, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(dc, name, value)
    items, texts = made_up()
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = with_leaks(make_docs(enumerate(texts)), table, keep=("doc_id", "ids")).collect()
    assert len(got) == len(texts)
    found = {(row.doc_id, leak.item) for row in got for leak in row.leaks}
    expected = plain_search(items, texts)
    assert len(expected) > 60
    assert found == expected


def test_search_returns_all_above_the_threshold(monkeypatch):
    monkeypatch.setattr(dc, "BLOCK", 3)
    items, texts = made_up()
    index = ItemIndex([(item, item) for item in items if words_of(item)])
    for text in texts[5:60]:
        words = set(words_of(text))
        total = [0.0] * len(index.shingles)
        for word in words & index.items.keys():
            for item, score in zip(index.items[word], index.scores[word], strict=True):
                total[item] += score
        assert index.search(words) == [i for i, score in enumerate(total) if score >= 1]


def test_reworded_end_is_a_leak_unless_it_is_the_answer():
    question = " ".join(f"word{i}" for i in range(60)) + "."
    answer = "This is how it ends."
    text = f"{question} Something else entirely."
    assert ItemIndex([(f"{question} {answer}", None)]).leaks(text).keys() == {0}
    assert ItemIndex([(f"{question} {answer}", answer)]).leaks(text) == {}


def test_separate_answers_and_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "what is the name of it", "forty two"), (2, None, "x")], "item_id long, text string, reply string")
    docs = make_docs([(1, "so what is the name of it? forty two!"), (2, "so what is the name of it, then")])
    got = {r.doc_id: [leak.item for leak in r.leaks] for r in with_leaks(docs, items, answer="reply").collect()}
    assert got == {1: [1], 2: []}
    assert [r.leaks for r in with_leaks(docs, items.limit(0)).collect()] == [[], []]
    assert with_leaks(docs.limit(0), items).collect() == []
