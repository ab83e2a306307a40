"""Benchmark items that leaked into training documents.

The items of a benchmark are indexed by their words, with BM25 weights. Every
document is cut into overlapping passages, long enough to hold any item, and
each passage is a query: block-max WAND returns all items whose score reaches
the threshold, skipping lists and blocks of lists that can't. Passages in which no item gets
enough from its rarer words aren't searched; none of them can hold one. An item is then
verified in the words around the passage: at least 80 % of its five-word
shingles must be there and, if the benchmark has answers, 80 % of the words of
its answer.

Scores are scaled for each item by the least that such an overlap leaves of its
highest score. So the threshold is 1 for all, and no leak falls below it.

Defined results: NULL and empty texts neither leak nor contain leaks. An item
shorter than five words is one shingle. Equal items are all reported, and so
are equal documents. Input columns other than the named ones are passed on or
not read at all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.llm.tables import read_table

WORD = re.compile(r"\w+")
SHINGLE = 5
OVERLAP = 0.8
K1, B = 1.2, 0.75
BLOCK = 64
INDEX_BYTES = 32_000_000


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class ItemIndex:
    """Inverted index of benchmark items, given as (question and answer, answer or None)."""

    def __init__(self, items: list[tuple[str, str | None]]):
        words = [words_of(text) for text, _ in items]
        self.shingles = [shingles(own) for own in words]
        self.answers = [set(words_of(answer)) for _, answer in items]
        self.step = max(32, max((len(own) for own in words), default=0) * 5 // 4)
        found = Counter(word for own in words for word in set(own))
        mean = sum(map(len, words)) / max(len(words), 1)
        lists: dict[str, list[tuple[int, float]]] = {}
        for item, own in enumerate(words):
            counts = Counter(own)
            norm = K1 * (1 - B + B * len(own) / max(mean, 1))
            score = {
                word: np.log1p((len(items) - found[word] + 0.5) / (found[word] + 0.5)) * n * (K1 + 1) / (n + norm)
                for word, n in counts.items()
            }
            missing = int((1 - OVERLAP) * len(self.shingles[item]) + 1e-9)
            least = sum(sorted(score.values())[: max(len(score) - missing, 1)]) * (1 - 1e-6)
            for word, part in score.items():
                lists.setdefault(word, []).append((item, part / least))
        self.items = {word: [item for item, _ in entries] for word, entries in lists.items()}
        self.scores = {word: [part for _, part in entries] for word, entries in lists.items()}
        self.most = {word: max(parts) for word, parts in self.scores.items()}
        self.block_most = {
            word: [max(parts[i : i + BLOCK]) for i in range(0, len(parts), BLOCK)] for word, parts in self.scores.items()
        }
        self.set_bounds(len(items))

    def set_bounds(self, n_items: int) -> None:
        """Words in many items can't make a leak by themselves. Keep, for each
        item, what it needs of other words, and the lists of those in one array."""
        common = np.zeros(n_items)
        rare = sorted(self.items, key=lambda w: (-len(self.items[w]), w))
        while rare:
            more = common.copy()
            more[self.items[rare[0]]] += self.scores[rare[0]]
            if more.max() > 0.6:
                break
            common = more
            del rare[0]
        self.needed = (1 - common) * (1 - 1e-6)
        self.rare = {word: i for i, word in enumerate(rare)}
        self.rare_size = np.array([len(self.items[word]) for word in rare], np.int64)
        self.rare_items = np.array([item for word in rare for item in self.items[word]], np.int64)
        self.rare_scores = np.array([part for word in rare for part in self.scores[word]])

    def promising(self, words: list[str]) -> list[int]:
        """The passages in which some item gets enough from its rarer words.
        Passage n covers the steps n and n + 1 of the text."""
        rare = np.fromiter(map(self.rare.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(rare >= 0)
        size = self.rare_size[rare[at]]
        if not size.sum():
            return []
        first = np.cumsum(self.rare_size)[rare[at]] - size
        entry = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        n = len(self.needed)
        cell = np.repeat(at // self.step + 1, size) * n + self.rare_items[entry]
        cells, where = np.unique(np.concatenate([cell, cell - n]), return_inverse=True)
        enough = np.bincount(where, np.tile(self.rare_scores[entry], 2)) >= self.needed[cells % n]
        return np.unique(np.maximum(cells[enough] // n - 1, 0)).tolist()

    def search(self, passage: set[str]) -> list[int]:
        """All items with a score of 1 or more for the words of ``passage``."""
        cursors = [[self.items[word][0], 0, word] for word in passage if word in self.items]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for at, (item, _, word) in enumerate(cursors):
                bound += self.most[word]
                if bound >= 1:
                    pivot = item
                    break
            if pivot is None:
                break
            while at + 1 < len(cursors) and cursors[at + 1][0] == pivot:
                at += 1
            ahead = cursors[: at + 1]
            for cursor in ahead:
                self.advance(cursor, pivot)
            ahead = [c for c in ahead if c[0] is not None]
            bound = sum(self.block_most[word][place // BLOCK] for item, place, word in ahead)
            if bound >= 1:
                here = [(place, word) for item, place, word in ahead if item == pivot]
                if sum(self.scores[word][place] for place, word in here) >= 1:
                    found.append(pivot)
                beyond = pivot + 1
            else:  # nothing before the end of the nearest block can do
                ends = [self.items[w][min((p // BLOCK + 1) * BLOCK, len(self.items[w])) - 1] for _, p, w in ahead]
                others = [c[0] for c in cursors[at + 1 :]]
                beyond = max(pivot + 1, min([*(end + 1 for end in ends), *others], default=pivot + 1))
            for cursor in ahead:
                self.advance(cursor, beyond)
            cursors = [c for c in cursors if c[0] is not None]
        return found

    def advance(self, cursor: list, item: int) -> None:
        """Move to the first entry at or after ``item``; None at the list's end."""
        if cursor[0] is None or cursor[0] >= item:
            return
        entries, place = self.items[cursor[2]], cursor[1]
        while place < len(entries) and entries[place] < item:
            block_end = (place // BLOCK + 1) * BLOCK
            place = block_end if block_end <= len(entries) and entries[block_end - 1] < item else place + 1
        cursor[:2] = (entries[place], place) if place < len(entries) else (None, place)

    def leaks(self, text: str | None) -> dict[int, tuple[float, float | None]]:
        """The items found in a text, with the shares of shingles and of answer
        words that are there; the latter is None for items without an answer."""
        words = words_of(text)
        if not words or not self.items:
            return {}
        found: dict[int, tuple[float, float | None]] = {}
        for start in (self.step * passage for passage in self.promising(words)):
            passage = words[start : start + 2 * self.step]
            items = self.search(set(passage))
            around = words[max(0, start - self.step) : start + 3 * self.step] if items else []
            there, known = shingles(around) if items else set(), set(around)
            for item in items:
                own, answer = self.shingles[item], self.answers[item]
                if len(next(iter(own))) < SHINGLE:  # a short item: look for it as a whole
                    size = len(next(iter(own)))
                    there = there | {tuple(around[i : i + size]) for i in range(len(around) - size + 1)}
                overlap = len(own & there) / len(own), len(answer & known) / len(answer) if answer else None
                if all(share is None or share >= OVERLAP for share in overlap):
                    found[item] = max(found.get(item, overlap), overlap)
        return found


def with_leaks(docs: DataFrame, items: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text", item: str = "item_id", question: str = "text", answer: str | None = None) -> DataFrame:
    """The columns ``keep`` of every row and ``leaks``, an array of the items
    found there (``item``, ``overlap``, ``answer_overlap``). ``answer`` names the
    column with the items' answers; an item without one is judged by its shingles
    alone, and its ``answer_overlap`` is NULL.

    A large benchmark is indexed in parts of at most ``INDEX_BYTES``, and every
    part is searched for in turn."""
    items = items.where(F.coalesce(F.length(question), F.lit(0)) > 0)
    size = items.agg(F.coalesce(F.sum(F.octet_length(question)), F.lit(0))).head()[0]
    parts = max(1, -(-size // INDEX_BYTES))
    id_type = items.schema[item].dataType.simpleString()
    leak_type = f"array<struct<item: {id_type}, overlap: double, answer_overlap: double>>"
    rows = docs.select(*(F.col(name).alias(f"kept {name}") for name in keep), F.col(text).alias("text"), F.expr(f"cast(array() as {leak_type})").alias("leaks"))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64(question), F.lit(parts)) == part).select(item, question, *([answer] if answer else []))
        rows = search_part(rows, chosen.collect())
    return rows.select(*(F.col(f"kept {name}").alias(name) for name in keep), "leaks")


def search_part(rows: DataFrame, items: list) -> DataFrame:
    """``rows`` with more ``leaks``: those among ``items`` (id, question, answer)."""
    texts = [(f"{row[1]}\n{row[2] or ''}", row[2]) if len(row) > 2 else (row[1], None) for row in items]
    usable = [i for i, (text, _) in enumerate(texts) if words_of(text)]
    shared = rows.sparkSession.sparkContext.broadcast((ItemIndex([texts[i] for i in usable]), [items[i][0] for i in usable]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, ids = shared.value
        for batch in batches:
            leaks = [
                [*before, *({"item": ids[i], "overlap": a, "answer_overlap": b} for i, (a, b) in sorted(index.leaks(text.as_py()).items()))]
                for text, before in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1).to_pylist(), strict=True)
            ]
            columns = [*batch.columns[:-1], pa.array(leaks, batch.schema.field(batch.num_columns - 1).type)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return rows.mapInArrow(search, rows.schema)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    found = with_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.overlap", "leak.answer_overlap"
    )
