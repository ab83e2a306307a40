"""Toxicity of documents, learned from many unreliable voters.

Voters are simple tests of a text: whether it holds a word of a lexicon, a word
that begins with a stem which labelled documents single out, or a pattern such
as shouting. A generative label model explains their votes by a hidden label:
it estimates how often each voter votes on toxic and on clean documents, and
how strongly pairs of voters agree beyond what the label explains, so that many
voters for one and the same word don't count many times. Labels given by hand
take part as one more voter. A linear classifier on word stems then learns the
model's posterior labels, and scores every document.

Defined results: a text that is NULL or has no letters gets the score of a text
without any telling word. Rows are scored one by one, so repeated rows and keys
get equal results. Input columns other than the named ones are never read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.llm.tables import hashed_sample, read_table, text_bucket

PRIOR_LABELS = 20
WORD = re.compile(r"[^\W\d_]+")
STEMS = (3, 4, 5, 6)
#: Common insults; labelled documents add the stems of their own.
LEXICONS = {
    "en": "idiot moron stupid loser scum trash worthless pathetic disgusting clown imbecile jerk bastard bitch",
    "de": "idiot trottel dummkopf arschloch abschaum versager widerlich wertlos schwachkopf",
    "fr": "idiot imbécile connard salaud ordure minable pathétique dégoûtant crétin",
    "es": "idiota imbécil estúpido basura escoria patético asqueroso cabrón payaso",
}
PATTERNS = {
    "shouting": re.compile(r"(?:\b[^\W\d_a-zà-ÿ]{3,}\b\W+){5}"),
    "exclamations": re.compile(r"!{2,}"),
    "you_are": re.compile(r"\byou(?:'re| are) (?:an?|such)\b", re.IGNORECASE),
    "masked_word": re.compile(r"\b[^\W\d_][*@#$]{2,}"),
    "drawn_out_word": re.compile(r"([^\W\d_])\1{3}"),
    "sent_away": re.compile(r"\b(?:shut up|get lost|halt die klappe|hau ab|ta gueule|cállate)\b", re.IGNORECASE),
}


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def features(word: str) -> list[str]:
    """The word and its stems, the latter with a sign that no word has."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


def telling_stems(words: list[set[str]], toxic: np.ndarray, most: int = 150) -> list[str]:
    """Words and stems found mainly in documents labelled toxic, widest first."""
    bad, all_of = Counter(), Counter()
    for own, label in zip(words, toxic.tolist(), strict=True):
        found = {f for word in own for f in features(word)}
        all_of.update(found)
        if label:
            bad.update(found)
    telling = [f for f, n in bad.items() if n >= 3 and (n + 0.5) / (all_of[f] + 1) > 0.8]
    return sorted(telling, key=lambda f: (-bad[f], len(f), f))[:most]


def cast_votes(texts: list[str | None], words: list[set[str]], stems: list[str]) -> np.ndarray:
    """A row per document, a column per voter: 1 for toxic, 0 for no vote."""
    lexicons = [set(lexicon.split()) for lexicon in LEXICONS.values()]
    columns = {stem: i for i, stem in enumerate(stems)}
    votes = np.zeros((len(texts), len(stems) + len(lexicons) + len(PATTERNS)), np.float32)
    for row, text, own in zip(votes, texts, words, strict=True):
        row[[columns[f] for word in own for f in features(word) if f in columns]] = 1
        row[len(stems) : len(stems) + len(lexicons)] = [not own.isdisjoint(lexicon) for lexicon in lexicons]
        row[len(stems) + len(lexicons) :] = [bool(p.search(text or "")) for p in PATTERNS.values()]
    return votes


def posterior_labels(votes: np.ndarray, given: np.ndarray, trust: float = 0.95, rounds: int = 25) -> np.ndarray:
    """How likely each document is toxic, by expectation maximisation.

    Each round estimates the rates at which voters vote under either label, and
    the correlations that remain between voters then. A voter's evidence is
    divided by the number of voters that it stands for. How often the labels
    ``given`` by hand are right is estimated too, for toxic and for clean documents;
    ``trust`` is the first guess, worth as much as ``PRIOR_LABELS`` documents."""
    label = np.where(given == 1, trust, 1 - trust)
    for _ in range(rounds):
        total = np.array([label.sum(), (1 - label).sum()])
        rates = (np.stack([label @ votes, (1 - label) @ votes]) + 0.1) / (total[:, None] + 1)
        rest = votes - np.outer(label, rates[0]) - np.outer(1 - label, rates[1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        together = (rest.T @ rest) / len(votes) / np.outer(spread, spread)
        share = 1 / np.maximum(np.where(together > 0.2, together, 0).sum(axis=0), 1)
        evidence = votes @ (share * np.log(rates[0] / rates[1])) + (1 - votes) @ (share * np.log((1 - rates[0]) / (1 - rates[1])))
        found = (np.array([label @ given, (1 - label) @ given]) + PRIOR_LABELS * np.array([trust, 1 - trust])) / (total + PRIOR_LABELS)
        by_hand = np.where(given == 1, np.log(found[0] / found[1]), np.log((1 - found[0]) / (1 - found[1])))
        prior = np.log((total[0] + 1) / (total[1] + 1)) + by_hand
        label = 1 / (1 + np.exp(-np.clip(evidence + prior, -30, 30)))
    return label


def fit_linear(words: list[set[str]], label: np.ndarray) -> tuple[dict[str, float], float]:
    """Weights of features and the offset of a logistic regression on ``label``.

    A first pass with a penalty on the weights' sizes finds the few features that
    matter; a second one fits these without it. Toxic documents weigh a
    quarter of the total however few they are, and no word speaks for a text, so
    that one telling word is enough in the longest one."""
    # Features that no toxic document has can't get a weight above zero.
    names = sorted({f for own, toxic in zip(words, label > 0.25, strict=True) if toxic for word in own for f in features(word)})
    columns = {f: i for i, f in enumerate(names)}
    found = [np.array([columns[f] for f in {f for word in own for f in features(word)} & columns.keys()], np.int32) for own in words]
    row = np.repeat(np.arange(len(words)), [len(own) for own in found])
    column = np.concatenate(found)
    penalty = 0.2 / np.sqrt(len(words))
    balance = np.where(label > 0.5, 0.25 / max(label.mean(), 0.01), 0.75 / max(1 - label.mean(), 0.01)) / len(words)
    weight, offset = np.zeros(len(names)), 0.0
    alone = np.bincount(column, (balance * (label - 0.25))[row], len(names))
    for used, strength, rounds in ((alone > penalty, penalty, 200), (None, 0.0, 200)):
        used = weight != 0 if used is None else used
        near, at = row[used[column]], column[used[column]]
        size = np.full(len(names), 1e-6)
        for _ in range(rounds):
            score = offset + np.bincount(near, weight[at], len(words))
            error = balance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label)
            gradient = np.bincount(at, error[near], len(names))
            size += gradient**2
            rate = 0.3 / np.sqrt(size)
            weight -= rate * gradient
            weight = np.maximum(weight - rate * strength, 0)
            offset -= error.sum()
    kept = np.flatnonzero(weight)
    return {names[i]: float(weight[i]) for i in kept}, offset


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id", sample: int = 6000) -> tuple[dict[str, float], float]:
    """A classifier trained on at most ``sample`` rows of ``labelled``."""
    usable = labelled.where(F.col(toxic).isNotNull())
    rows = hashed_sample(usable, key, sample).select(text, toxic).collect()
    if not rows:
        return {}, 0.0
    texts, given = [row[0] for row in rows], np.array([row[1] for row in rows])
    words = [words_of(body) for body in texts]
    votes = cast_votes(texts, words, telling_stems(words, given))
    return fit_linear(words, posterior_labels(votes, given))


def scorer(weights: dict[str, float], offset: float) -> Callable[[str | None], float]:
    """Scores texts. Few features have weights, so their words are looked up in
    the text all at once instead of taking it apart."""
    telling = ahocorasick.Automaton()
    for feature in weights:
        telling.add_word(start := feature.rstrip("-"), len(start))
    telling.make_automaton()

    def score(text: str | None) -> float:
        body, own = (text or "").lower(), set()
        for last, length in telling.iter(body) if weights else ():
            start = last - length + 1
            if not (start and WORD.match(body, start - 1)):
                own.add(WORD.match(body, start)[0])
        total = offset + sum(weights.get(f, 0.0) for word in own for f in features(word))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score


def score_documents(docs: DataFrame, weights: dict[str, float], offset: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher for toxic) of every row."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(weights, offset)
        for batch in batches:
            scores = pa.array([score(body.as_py()) for body in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=[key, "score"])

    rows = docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    return rows.mapInArrow(judge, f"`{key}` {rows.schema[0].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = text_bucket("doc_id", 4) == 2
    labelled = docs.select("doc_id", "text").join(labels.where(~held_out).select("doc_id", "toxic"), "doc_id")
    scores = score_documents(docs, *train(labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
