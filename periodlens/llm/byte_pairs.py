"""Byte-pair encoding and decoding of whole documents.

Documents are split into words by the vocabulary's pattern. Within a task, all
new words of a batch are encoded together, by replaying the vocabulary's merges
over them: an index leads from each merge to the places where its pair of
tokens stands, merges are applied in rank order, and only the pairs to the left
and right of a merged place are looked up anew. A word is encoded once for as
long as it stays in the task's store, whose size is bounded.

Defined results: a NULL or empty text has no tokens and decodes to no bytes.
Every row is encoded by itself, so repeated rows and keys get equal results.
Columns of the input other than key and text are never read.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.llm.tables import read_table, with_fields

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STORED_WORDS = 200_000
BATCH_ROWS = 500
LONG_WORD = 64
NO_MERGE = 1 << 31


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a line each, in base 64."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeReplay:
    """Encodes many words at once by replaying merges in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {
            (ranks[token[:i]] << 32 | ranks[token[i:]]): rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs))
        self.merges = np.array([pairs[pair] for pair in self.pairs.tolist()])

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that pairs of tokens merge into, ``NO_MERGE`` if none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merges[at], NO_MERGE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The packed token ids of each word.

        The index holds the places of all possible merges, by rank. Every step
        reads it in that order, applies the first merge that it has for each
        word, and replaces the entries of the places this touched."""
        out = [self.encode_alone(word) if len(word) > LONG_WORD else b"" for word in words]
        batch = [i for i, word in enumerate(words) if len(word) <= LONG_WORD]
        size = np.array([len(words[i]) for i in batch], np.int64)
        ids = self.byte_ids[np.frombuffer(b"".join(words[i] for i in batch), np.uint8)]
        word = np.repeat(np.arange(len(batch)), size)
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        word = np.r_[word, -1]  # what lies before the first byte and after the last
        merge = np.full(len(ids), NO_MERGE)  # of the token here and the next
        first = np.zeros(len(batch), np.int64)

        def entries(places: np.ndarray) -> np.ndarray:
            """Look up the merges at ``places``; those that exist, for the index."""
            places = places[word[places] == word[after[places]]]
            merge[places] = found = self.merge_of(ids[places], ids[after[places]])
            return (found << 32 | places)[found != NO_MERGE]

        index = np.sort(entries(np.arange(len(ids))))
        while len(index):
            place = index & 0xFFFFFFFF
            first[word[place[::-1]]] = np.arange(len(index))[::-1]  # the last one written stays
            chosen = first[word[place]] == np.arange(len(index))
            at = place[chosen]
            right = after[at]
            ids[at], ids[right] = index[chosen] >> 32, -1
            merge[at] = merge[right] = NO_MERGE
            after[at] = beyond = after[right]
            inside = word[beyond] == word[at]
            before[beyond[inside]] = at[inside]
            left = before[at]
            new = np.concatenate([entries(left[word[left] == word[at]]), entries(at)])
            index = np.sort(np.concatenate([index[merge[place] == index >> 32], new]))
            index = index[np.diff(index, prepend=-1) != 0]

        kept = ids >= 0
        packed = ids[kept].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(word[:-1][kept], minlength=len(batch)))
        for i, start, end in zip(batch, [0, *ends.tolist()], ends.tolist(), strict=False):
            out[i] = packed[start:end]
        return out

    def encode_alone(self, word: bytes) -> bytes:
        """The packed token ids of one word: always the first of the lowest merges."""
        parts: list[bytes] = [word[i : i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        rank_of = self.ranks.get
        queue = [(r, i, 2) for i in range(len(word) - 1) if (r := rank_of(word[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, at, length = heapq.heappop(queue)
            right = after[at]
            if not parts[at] or right == len(word) or len(parts[at]) + len(parts[right]) != length:
                continue  # a neighbour was merged meanwhile
            parts[at] += parts[right]
            parts[right] = b""
            after[at] = right = after[right]
            if right < len(word):
                before[right] = at
            for a, b in ((before[at], at), (at, right)):
                if a >= 0 and b < len(word) and (r := rank_of(pair := parts[a] + parts[b])) is not None:
                    heapq.heappush(queue, (r, a, len(pair)))
        return np.array([self.ranks[part] for part in parts if part], "<u4").tobytes()


class Encoder:
    """Turns texts into packed token ids, remembering recent words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORDS):
        self.replay = MergeReplay(ranks)
        self.split = regex.compile(pattern).findall
        self.packed: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Of each text, the ids as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        if len(self.packed) > STORED_WORDS:
            self.packed.clear()
        new = {word: word.encode() for words in split for word in words if word not in self.packed}
        for word, raw in new.items():
            if raw in self.replay.ranks:
                self.packed[word] = self.replay.ranks[raw].to_bytes(4, "little")
        new = {word: raw for word, raw in new.items() if word not in self.packed}
        if new:
            self.packed.update(zip(new, self.replay.encode(list(new.values())), strict=True))
        return [b"".join(map(self.packed.__getitem__, words)) for words in split]


def some_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, to bound what a task holds as objects."""
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and ``ids`` of every row: the token ids, packed as little-endian
    unsigned 32-bit integers, the form in which training reads them."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, pattern)
        for batch in some_rows(batches):
            ids = encoder.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=[key, "ids"])

    rows = docs.select(F.col(key).alias(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, with_fields(rows, 1, "ids binary"))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` and ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in some_rows(batches):
            texts = [
                b"".join(map(tokens.__getitem__, array("I", packed or b""))) for packed in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.binary())], names=[key, "ids", "decoded"]
            )

    rows = encoded.select(key, "ids")
    return rows.mapInArrow(decode, with_fields(rows, 2, "decoded binary"))


def token_digests(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count of every row, and SHA-256 of its packed ids and of the bytes
    that they decode to: enough to compare two tokenised corpora."""
    decoded = decode_documents(encode_documents(docs, ranks, key=key, text=text), ranks, key=key)
    return decoded.select(
        key,
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_ranks() -> dict[bytes, int]:
    """The English vocabulary of the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token digests of every document."""
    return token_digests(read_table(spark, root, "documents"), default_ranks())
