"""Held-out accuracy, and odd rows, on texts made up for the test: mild insults
and an invented language whose toxic words share stems."""

import random

import numpy as np

from periodlens.llm.toxicity import posterior_labels, score_documents, train


def made_up(seed, n):
    rng = random.Random(seed)
    syllables = "ba du ki lo me nu pa ri so ta ve zu".split()
    rows = []
    for _ in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(rng.randrange(5, 300))]
        if toxic := rng.random() < 0.2:
            bad = rng.choice(["Idiot", "LOSER!", "grax" + rng.choice(syllables), "qworf" + rng.choice(syllables)])
            words.insert(rng.randrange(len(words)), bad)
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, toxic int, score string"
    labelled = [(i, text, toxic, "x") for i, (text, toxic) in enumerate(made_up(1, 800))]
    labelled += [(900, None, 0, ""), (901, "", None, ""), (None, "no key", 0, "")]
    weights, offset = train(spark.createDataFrame(labelled, schema))
    rows = made_up(2, 300) + [(None, 0), ("", 0), ("badu " * 50_000 + "idiot", 1), ("preidiot", 0)]
    docs = spark.createDataFrame([(i, text, None, "x") for i, (text, _) in enumerate(rows)], schema)
    got = {r.doc_id: r.score for r in score_documents(docs, weights, offset).collect()}
    assert len(got) == len(rows)
    assert all(0 <= score <= 1 for score in got.values())
    assert sum((got[i] >= 0.3) != toxic for i, (_, toxic) in enumerate(rows[:300])) <= 5
    assert [got[i] >= 0.3 for i in range(300, 304)] == [False, False, True, False]


def test_copies_of_a_voter_count_once():
    """Ten copies of a poor voter don't outvote three good ones."""
    rng = np.random.default_rng(4)
    label = rng.random(3000) < 0.3
    good = [np.where(rng.random(3000) < 0.9, label, ~label) for _ in range(3)]
    poor = np.where(rng.random(3000) < 0.65, label, ~label)
    votes = np.stack(good + [poor] * 10, axis=1).astype(np.float32)
    found = posterior_labels(votes, np.where(rng.random(3000) < 0.6, label, ~label), trust=0.55)
    assert ((found > 0.5) == label).mean() > 0.95


def test_label_model_corrects_labels_given_by_hand():
    """Of the labels, one in eight is wrong; voters of different quality tell."""
    rng = np.random.default_rng(6)
    label = rng.random(4000) < 0.3
    votes = np.stack([np.where(rng.random(4000) < right, label, ~label) for right in (0.9, 0.85, 0.8, 0.75, 0.7)], axis=1)
    given = np.where(rng.random(4000) < 0.875, label, ~label).astype(int)
    found = posterior_labels(votes.astype(np.float32), given) > 0.5
    assert (given == label).mean() < 0.89 and (found == label).mean() > 0.95


def test_nothing_to_learn_from(spark):
    labelled = spark.createDataFrame([], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [tuple(r) for r in score_documents(docs, *train(labelled)).collect()] == [(1, 0.5)]
    assert score_documents(docs.limit(0), {}, 0.0).collect() == []
