"""Every row lands in one shard, shards fit, and none is split without need."""

import random
from collections import defaultdict

import pytest

from periodlens.llm import sharding
from periodlens.llm.sharding import assign_shards


@pytest.mark.parametrize("bits", [8, 2])
def test_shards(make_docs, monkeypatch, bits):
    monkeypatch.setattr(sharding, "ROUND_BITS", bits)
    rng = random.Random(bits)
    rows = [(i, "x" * rng.randrange(200)) for i in range(300)]
    rows += [(7, "same row" * 10)] * 100 + [(None, None), (None, None), (1, None), (2, "é" * 1500), (3, "")]
    got = assign_shards(make_docs(rows), 1000).collect()
    assert sorted((str(r.doc_id), r.n_bytes) for r in got) == sorted((str(k), len((t or "").encode())) for k, t in rows)
    shards = defaultdict(list)
    for row in got:
        shards[row.shard].append(row)
    for name, members in shards.items():
        total = sum(r.n_bytes for r in members)
        assert {r.shard_bytes for r in members} == {total}
        assert total <= 1000 or len(members) == 1
        assert not any(name != other and other.startswith(name) for other in shards)
        beside = sum(r.n_bytes for r in got if name and r.shard.startswith(name[:-1]))
        assert name == "" or beside > 1000


def test_small_and_empty_tables(make_docs):
    assert [tuple(r) for r in assign_shards(make_docs([(1, "ab")]), 10).collect()] == [(1, 0, 2, "", 2)]
    assert assign_shards(make_docs([]), 10).collect() == []
