"""Held-out accuracy on texts in three languages made up for the test, a check
of the gradients, and odd rows."""

import random

import numpy as np

from periodlens.llm import language
from periodlens.llm.language import gradients_of, predict_languages, train, train_on, windows

SYLLABLES = {"xa": "tho ing wha ble sted", "xb": "sch ung keit über ein", "xc": "ción ñar dor que llo"}


def made_up(seed, n):
    rng = random.Random(seed)
    word = lambda name: "".join(rng.choices(SYLLABLES[name].split(), k=rng.randrange(1, 4)))
    names = [rng.choice(sorted(SYLLABLES)) for _ in range(n)]
    return [" ".join(word(name) for _ in range(rng.randrange(4, 200))) for name in names], names


def test_held_out_accuracy(spark, monkeypatch):
    monkeypatch.setattr(language, "STEPS", 150)
    schema = "doc_id long, text string, lang string, score string, lang_pred string"
    texts, names = made_up(1, 200)
    rows = [(i, t, n, "x", "x") for i, (t, n) in enumerate(zip(texts, names, strict=True))] + [(None, None, "xa", "", "")]
    network = train_on(spark.createDataFrame(rows, schema))
    texts, names = made_up(2, 150)
    texts += [None, "", "123 ... ²", texts[0], (texts[1] + " ") * 3000]
    rows = [(i, text, None, "x", "x") for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in predict_languages(spark.createDataFrame(rows, schema), network).collect()}
    assert len(got) == len(texts)
    assert sum(got[i].lang_pred == name for i, name in enumerate(names)) >= 145
    assert [(got[i].lang_pred, got[i].score) for i in (150, 151, 152)] == [("und", 0.0)] * 3
    assert (got[153].lang_pred, got[153].score) == (got[0].lang_pred, got[0].score)
    assert got[154].lang_pred == got[1].lang_pred
    assert all(0 <= r.score <= 1 for r in got.values())


def test_gradients(monkeypatch):
    monkeypatch.setattr(language, "STEPS", 3)
    texts, names = made_up(3, 20)
    network = train(texts, names)
    for name in ("embedding", "filters", "filter_bias", "dense", "bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    rows, labels = np.concatenate([windows(t)[:1] for t in texts]), np.arange(20) % 3

    def loss():
        return -np.log(network.predict(rows)[np.arange(20), labels]).mean()

    weights = [network.embedding, network.filters, network.filter_bias, network.dense, network.bias]
    for weight, gradient in zip(weights, gradients_of(network, rows, labels), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 1e-5
        above = loss()
        weight[at] -= 2e-5
        assert np.isclose((above - loss()) / 2e-5, gradient[at], rtol=1e-3)
        weight[at] += 1e-5


def test_nothing_to_learn_from(make_docs):
    docs = make_docs([(1, "some text")])
    assert [tuple(r) for r in predict_languages(docs, None).collect()] == [(1, "und", 0.0)]
    assert predict_languages(make_docs([]), None).collect() == []
