"""The clean customer table against a plain version in Python, on the ledger's own
dirty rows and on some made up for the test."""

import datetime as dt
import os
import unicodedata
from collections import Counter

import pytest

from periodlens.plans.customer_master import build_customer_master
from periodlens.sources import read_ledger
from periodlens.sources.schemas import DIM_SCHEMA


def loose(text):
    plain = unicodedata.normalize("NFKD", text)
    return "".join(c for c in plain if not unicodedata.combining(c)).casefold()


def plain_master(rows):
    rows = [(r[0], *((text or "").strip() or None for text in r[1:4]), r[4]) for r in rows]
    counts, spelling = Counter(r[2] for r in rows if r[2]), {}
    for text in sorted(counts, key=lambda t: (-counts[t], t.encode())):
        spelling.setdefault(loose(text), text)
    by_customer = {}
    for key, name, segment, country, at in rows:
        by_customer.setdefault(key, []).append((name, segment and spelling[loose(segment)], country, at))
    found = []
    for key, own in by_customer.items():
        picked = []
        for i in range(3):
            filled = [(r[3] or dt.datetime.min, r[i]) for r in own if r[i] is not None]
            latest = max((at for at, _ in filled), default=None)
            picked.append(min((text for at, text in filled if at == latest), key=str.encode, default=None))
        times = [r[3] for r in own if r[3]]
        found.append((key, *picked, min(times, default=None), len({r[1] for r in own} - {None}) > 1))
    return sorted(found, key=lambda row: row[0])


def build(dim, folder):
    clean = build_customer_master(dim, folder)
    return clean, sorted(map(tuple, clean.collect()), key=lambda row: row[0])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_plain_version(spark, data_dir, scratch, folder):
    dim = read_ledger(spark, os.path.join(data_dir, folder)).dim
    clean, rows = build(dim, f"{scratch}/a")
    assert rows == plain_master([tuple(r) for r in dim.collect()])
    again, once_more = build(clean.drop("needs_review"), f"{scratch}/b")
    assert [row[:-1] for row in once_more] == [row[:-1] for row in rows] and again.where("needs_review").count() == 0


def test_made_up_rows(spark, scratch):
    early, late = dt.datetime(2017, 1, 1), dt.datetime(2018, 1, 1)
    rows = [
        (1, " Ann ", "Segment A", None, late), (1, "Old", "segment a\N{NO-BREAK SPACE}", "DE", early), (1, None, None, "", None),
        (2, "b", "Segm\u00e9nt A", "FR", late), (2, "a", "Segment B", "ES", late), (2, "a", "Segment B", "ES", late),
        (3, "  ", None, None, None), (4, None, "Segment A", None, None),
    ]
    dim = spark.createDataFrame(rows, DIM_SCHEMA)
    _, found = build(dim, scratch)
    assert found == [
        (1, "Ann", "Segment A", "DE", early, False), (2, "a", "Segment A", "ES", late, True),
        (3, None, None, None, None, False), (4, None, "Segment A", None, None, False),
    ]
    review = spark.read.parquet(f"{scratch}/needs_review.parquet")
    assert sorted(tuple(r) for r in review.collect()) == sorted(r for r in rows if r[0] == 2)
