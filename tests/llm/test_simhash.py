"""Fingerprints against a plain count, groups against all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from periodlens.llm import simhash
from periodlens.llm.components import connected_components
from periodlens.llm.simhash import fingerprint, linked_fingerprints, near_duplicates


def plain_fingerprint(text, n):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(keys, linked):
    """The smallest key that each key is linked to, by checking all pairs."""
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in keys:
        for b in keys:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in keys}


@pytest.mark.parametrize("n", [1, 3, 5])
def test_fingerprint(n):
    rng = random.Random(n)
    texts = [None, "", " \t", "One", "one TWO", "É é\x1fa\x85b c", "a " * 70_000]
    texts += [" ".join(rng.choices(["Ab", "c", "É", "\n", "dd"], k=rng.randrange(30))) for _ in range(50)]
    assert [fingerprint(t, n) for t in texts] == [plain_fingerprint(t, n) for t in texts]


@pytest.mark.parametrize("crowd", [1, 32])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, crowd):
    rng = random.Random(crowd)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            moved = centre
            for bit in rng.sample(range(64), rng.randrange(5)):
                moved ^= 1 << bit
            prints.add(moved)
    centre = rng.getrandbits(64)
    prints |= {centre ^ (rng.getrandbits(5) << 40) ^ rng.getrandbits(3) for _ in range(150)}
    monkeypatch.setattr(simhash, "CROWD", crowd)
    values = np.array(sorted(prints), np.uint64)
    bucket, members = [], []
    for p in values.tolist():
        for flip in simhash.ONE_BIT.tolist():
            bucket += [(p & 0xFFFFFFFF) ^ flip, ((p >> 32) ^ flip) | 1 << 32]
            members += [p, p]
    left, right = simhash.bucket_links(np.array(bucket, np.int64), np.array(members, np.uint64))
    links = set(zip(left.tolist(), right.tolist(), strict=True))
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    expected = groups(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 3)
    assert groups(sorted(prints), lambda a, b: (a, b) in links or (b, a) in links) == expected


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 150), (150, 300), (500, 500)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 150: 150, 200: 150, 300: 150}


def test_near_duplicates(make_docs):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=400)) for _ in range(20)]
    near = [t[:-2] + " z" for t in texts]
    rows = list(enumerate([*texts, *near, *texts, None, "", " ", "one"])) + [(5, texts[5]), (None, "one")]
    got = [tuple(r) for r in near_duplicates(make_docs(rows)).collect()]
    assert len(got) == len(rows)
    prints = {key: fingerprint(text, 3) for key, text in rows if key is not None}
    signed = lambda p: p - 2**64 if p >= 2**63 else p
    expected = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    for key, value, group in got:
        if key is not None:
            assert (value, group) == (signed(prints[key]), expected[key])


def test_empty_table(make_docs, spark):
    assert near_duplicates(make_docs([])).collect() == []
    assert linked_fingerprints(spark.createDataFrame([], "fingerprint long")).collect() == []
