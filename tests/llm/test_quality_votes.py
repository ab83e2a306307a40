"""Held-out accuracy on texts made up for the test, exact neighbours, odd rows."""

import random

import numpy as np

from periodlens.llm.quality_votes import NEIGHBOURS, fit, fit_on, score_documents, term_counts


def made_up(seed, n):
    rng = random.Random(seed)
    syllables = "ba du ki lo me nu pa ri so ta ve zu é".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.randrange(1, 5)))
    spoil = [str.upper, lambda w: w + "###", lambda w: w + " | ", lambda w: f"{w} {w} {w}"]
    rows = []
    for _ in range(n):
        good, how = rng.random() < 0.8, rng.choice(spoil)
        words = [word() for _ in range(rng.randrange(30, 300))]
        rows.append((" ".join(w if good else how(w) for w in words), int(good)))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, quality int, score string"
    labelled = [(i, text, good, "x") for i, (text, good) in enumerate(made_up(1, 500))] + [(None, None, 1, ""), (7, "", None, "")]
    neighbours = fit_on(spark.createDataFrame(labelled, schema))
    rows = made_up(2, 200)
    texts = [text for text, _ in rows] + [None, "", rows[0][0], "badu kilo " * 200_000]
    docs = spark.createDataFrame([(i, text, 0, "x") for i, text in enumerate(texts)], schema)
    got = {r.doc_id: r.score for r in score_documents(docs, neighbours).collect()}
    assert len(got) == len(texts)
    assert all(0 <= score <= 1 for score in got.values())
    assert sum((got[i] >= 0.3) != good for i, (_, good) in enumerate(rows)) <= 4
    assert got[200] == got[201]
    assert np.isclose(got[202], got[0])


def test_scores_equal_a_plain_search():
    rows = made_up(3, 120)
    found = fit([text for text, _ in rows], [good for _, good in rows])
    counts = np.stack([term_counts(text) for text, _ in made_up(4, 30)])
    for one, score in zip(counts, found.score(counts), strict=True):
        vector = found.embed(one[None])[0]
        nearest = sorted(((float(v @ vector), g) for v, g in zip(found.vectors, found.labels, strict=True)), reverse=True)
        votes = [(max(similar, 0) ** 4, label) for similar, label in nearest[:NEIGHBOURS]]
        assert np.isclose(score, sum(v * g for v, g in votes) / sum(v for v, _ in votes), atol=1e-4)


def test_nothing_to_learn_from(make_docs):
    assert [tuple(r) for r in score_documents(make_docs([(1, "text")]), None).collect()] == [(1, 0.5)]
    assert score_documents(make_docs([]), None).collect() == []
