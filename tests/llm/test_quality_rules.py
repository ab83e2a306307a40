"""Measures against a plain count in Python; the verdict and its order."""

import random
import re
from collections import Counter

from periodlens.llm.quality_rules import RULES, Rule, cascade_order, judge, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def odd_texts():
    rng = random.Random(3)
    few = [" ".join(rng.choice("abc") for _ in range(rng.randrange(40))) for _ in range(150)]
    lines = ["\n".join(rng.choice(["a b", " ", "", "a b ", "\t", "x|y #"]) for _ in range(9)) for _ in range(50)]
    return [
        None,
        "",
        " \n\t\x0b\x0c\r ",
        "one",
        "a b c",
        "a b c a b c",
        "é é b c\x1cd 👍 # é",
        "For " * 5000,
        *few,
        *lines,
    ]


def test_measures(make_docs):
    texts = odd_texts()
    got = {r.doc_id: tuple(r)[2:] for r in measure(make_docs(enumerate(texts))).collect()}
    assert len(got) == len(texts)
    for key, text in enumerate(texts):
        words, chars, symbols, lines, repeats = counted(text)
        assert got[key] == (words, chars, symbols, lines, repeats), text


def test_verdict(make_docs):
    rng = random.Random(5)
    clean = " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(80))
    texts = [clean, clean.upper(), clean.replace(" ", "### "), "too short", None, "same words again " * 50, clean]
    got = {r.doc_id: r for r in judge(make_docs(enumerate(texts))).collect()}
    assert [got[i].kept for i in range(7)] == [True, False, False, False, False, False, True]
    assert [got[i].base_failed for i in range(7)] == [False, False, False, True, True, True, False]
    assert got[1].failed_rule == "shouting"


def test_order_does_not_change_the_verdict(make_docs):
    docs = make_docs(enumerate(odd_texts()))
    one = {(r.doc_id, r.kept) for r in judge(docs).collect()}
    other = {(r.doc_id, r.kept) for r in judge(docs, rules=RULES[::-1], sample_rows=1).collect()}
    assert one == other


def test_rules_that_reject_nothing_come_last(make_docs):
    rules = (Rule("never", "false"), Rule("always", "true"))
    assert [r.name for r in cascade_order(measure(make_docs([(1, "a"), (2, "b")])), rules)] == ["always", "never"]


def test_empty_table(make_docs):
    assert judge(make_docs([])).collect() == []
