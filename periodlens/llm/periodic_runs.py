"""Detection of periodic runs: stretches in which the same few words repeat.

A run is a stretch of consecutive words with a smallest period q (words q apart
are equal) that holds at least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words,
and that no neighbouring word extends. Menus, broken templates and looping
generated text look like this; prose does not.

The search reads each text once, word by word. An earlier occurrence of a word
lies on a diagonal, its lag: if the words before both matched at that lag too,
the match grows by one, else it begins anew. A diagonal that isn't continued at a
word ends there, and if its match is long enough, its run is known at once. Only
active lags are kept, so the state stays small.

Most earlier occurrences can't belong to a run, and are never looked at. A run of
period q repeats its words for at least three periods. So, for lags above half of
a width and up to it, an occurrence counts only if as many words as the width
match, and of those only the latest: if an occurrence nearer than q matched over
q words or more, the whole run would have a smaller period. Which stretches of
1, 2, 4, 8, ... words match is worked out for a batch of texts at once, by pairing
the numbers of their halves; stretches that never repeat drop out on the way.

Defined results: a NULL or empty text has no words and no runs. Runs never cross
texts, and repeated rows and keys get equal results. Words are told apart exactly,
byte by byte. Input columns other than key and text are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlens.llm.tables import with_fields

MIN_PERIODS = 4
MIN_WORDS = 6
BATCH_BYTES = 4 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def recent_matches(words: np.ndarray, text_start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Earlier occurrences that may belong to a run, as (position, lag, width) in
    order of position: ``width`` words up to the position equal those ``lag``
    words earlier. ``words``: numbers of the words of several texts;
    ``text_start``: where the text of each begins."""
    at = np.arange(len(words))
    key = text_start * (words.max(initial=0) + 1) + words
    found = [np.empty((3, 0), np.int64)]
    width = 1
    number = np.full(len(words), -1)
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        same = key[1:] == key[:-1]
        lag = at[1:] - at[:-1]
        near = same & (lag <= width) & (2 * lag > width)
        found.append(np.stack([at[1:][near], lag[near], np.full(near.sum(), width)]))
        # Number the stretches that repeat and go on with pairs of them.
        repeats = np.r_[same, False] | np.r_[False, same]
        stretch = np.cumsum(np.r_[True, ~same])[: len(at)]
        number[:] = -1
        number[at[repeats]] = stretch[repeats]
        at = np.sort(at[repeats])
        at = at[at - width >= text_start[at]]
        at = at[number[at - width] >= 0]
        key = number[at - width] * (len(words) + 1) + number[at]
        width *= 2
    position, lag, widths = np.concatenate(found, axis=1)
    order = np.argsort(position, kind="stable")
    return position[order], lag[order], widths[order]


def grown_runs(matches: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every run, from matches in order of position."""

    def ended(lags: dict[int, int], end: int) -> Iterator[tuple[int, int, int]]:
        for lag, length in lags.items():
            if length + lag >= max(MIN_WORDS, MIN_PERIODS * lag):
                yield end - length - lag, length + lag, lag

    active: dict[int, int] = {}
    behind = 0
    for position, here in groupby(matches, key=itemgetter(0)):
        if position != behind:
            yield from ended(active, behind)
            active = {}
        grown = {lag: active.pop(lag, width - 1) + 1 for _, lag, width in here}
        yield from ended(active, position)
        active, behind = grown, position + 1
    yield from ended(active, behind)


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, without those after a run's first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def text_runs(texts: list[bytes]) -> tuple[list[int], list[list[tuple[int, int, int]]], list[bytes]]:
    """Number of words, runs in order, and collapsed text, of each text."""
    split = [text.split() for text in texts]  # of bytes, this parts at ASCII white space only
    sizes = np.array([len(words) for words in split], np.int64)
    starts = np.cumsum(sizes) - sizes
    numbers = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices
    matches = recent_matches(numbers.to_numpy().astype(np.int64), np.repeat(starts, sizes))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owner = np.searchsorted(starts, matches[0], "right") - 1
    cuts = np.flatnonzero(np.r_[True, np.diff(owner) != 0][: len(owner)]).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(owner)], strict=False):
        text = int(owner[a])
        position, lag, width = (column[a:b].tolist() for column in matches)
        first = int(starts[text])
        found = grown_runs(zip((p - first for p in position), lag, width, strict=True))
        runs[text] = sorted(found, key=lambda run: (run[0], run[2]))
    return sizes.tolist(), runs, [without_repeats(*pair) for pair in zip(split, runs, strict=True)]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``BATCH_BYTES`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``runs`` (start, length and period in words, from 0,
    ordered by start and period) and ``collapsed`` (the words joined by spaces,
    of each run only the first period) of every row."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                n_words, runs, collapsed = text_runs([body or b"" for body in part.column(1).to_pylist()])
                runs = [[dict(zip(RUN.names, run, strict=True)) for run in found] for found in runs]
                columns = [part.column(0), pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(RUN))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(collapsed, pa.binary())], names=[key, "n_words", "runs", "collapsed"]
                )

    rows = docs.select(F.col(key).alias(key), F.col(text).cast("binary").alias("body"))
    fields = with_fields(rows, 1, "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return rows.mapInArrow(search, fields).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_summary(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """For each row, how many runs it has, the one that repeats most often, and
    digests of all runs and of the collapsed text."""
    found = periodic_runs(docs, key)
    # Compared by length / period without rounding; ties go to the first run.
    most = F.expr(
        "aggregate(runs, get(runs, 0), (best, run) ->"
        " if(run.length * best.period > best.length * run.period, run, best))"
    )
    listed = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    return found.withColumn("most", most).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
