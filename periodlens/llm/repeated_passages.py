"""Removal of long passages that occur more than once in a corpus.

A byte goes if some string of ``length`` bytes that covers it starts anywhere
else too, in the same document or another. The search runs in three steps:

1. Every window of ``length`` bytes is filed under the smallest hash among the
   shorter strings in it, so equal windows are filed alike wherever they stand.
   Neighbouring windows mostly share their smallest string and form a run; a
   run that is filed under a string seen nowhere else can't repeat. A run that
   equals another as a whole repeats as a whole.
2. What is left are runs that share their string but not their surroundings, as
   at the edges of a repeated passage. Their texts are dealt out into shards by
   that string. Each shard builds its suffix array by prefix doubling on groups
   not yet sorted (Larsson and Sadakane), gets the common prefixes of
   neighbours (Kasai), and knows which of its windows repeat.
3. A string with very many different surroundings fills several shards. These
   exchange the sorted fingerprints of their distinct windows, cut into equal
   ranges, and find common ones by binary search.

Defined results: a NULL or empty text has no bytes and loses none, nor does any
text shorter than ``length``. Texts are told apart by hash and length, never by
key, so repeated rows are copies of each other and repeated keys do no harm.
Input columns other than the named ones are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.llm.tables import matched, read_table, with_fields, written

LENGTH = 400
PIECE = 1 << 18
SHARD_RUNS = 4096
SHARD_BYTES = 1 << 19
BORDER = 0xFF  # never part of a UTF-8 text

BYTE_HASHES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)
LEFT, RIGHT, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(31)
TEXT_KEY = ["text_hash", "n_bytes"]
LOCATION = np.dtype([("text_hash", "<i8"), ("n_bytes", "<i4"), ("start", "<i4")])


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of neighbouring strings from the hashes of each."""
    mixed = left * LEFT
    mixed += right * RIGHT
    mixed ^= mixed >> MIX
    return mixed


def short_size(length: int) -> int:
    """Size of the strings by which windows are filed: a power of two, a quarter to
    a half of ``length``."""
    return 1 << (length // 2).bit_length() - 1


def short_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of the short string from each position on."""
    hashes, width = BYTE_HASHES[data], 1
    while width < short_size(length):
        hashes, width = joined(hashes[:-width], hashes[width:]), 2 * width
    return hashes


def window_hashes(short: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The hashes of the whole windows that start at ``at``."""
    size = short_size(length)
    ends = at + length - 2 * size
    return joined(joined(short[at], short[at + size]), joined(short[ends], short[ends + size]))


def window_runs(data: np.ndarray, text_end: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """All runs in ``data``: start, number of windows, how often the run follows
    itself at once (as in periodic texts), smallest hash, hash of the whole run.
    ``text_end``: for each byte, where its text ends."""
    short = short_hashes(data, length)
    most = length - short_size(length) + 1
    least, width = short, 1
    while 2 * width <= most:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (most - width)], least[most - width :])
    text_end = text_end[: len(least)]
    inside = np.arange(length, len(least) + length) <= text_end
    # A window that begins with its smallest string is the last one to hold it.
    ends = (least[1:] != least[:-1]) | (short[: len(least) - 1] == least[:-1]) | (text_end[1:] != text_end[:-1])
    start = np.flatnonzero(np.r_[True, ends | (inside[1:] != inside[:-1])])
    size = np.diff(np.r_[start, len(least)])
    start, size = start[inside[start]], size[inside[start]]
    least = least[start]
    whole = joined(window_hashes(short, start, length), window_hashes(short, start + size - 1, length)) + size.astype(np.uint64)
    follows = (start[1:] == start[:-1] + size[:-1]) & (text_end[start[1:]] == text_end[start[:-1]])
    first = np.flatnonzero(np.r_[True, ~(follows & (whole[1:] == whole[:-1]) & (least[1:] == least[:-1]))][: len(start)])
    return start[first], size[first], np.diff(np.r_[first, len(start)]), least[first], whole[first]


def pieces(texts: Iterator[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of at least ``length`` bytes, several in one array or one in several:
    the bytes, and for each where its text ends here, its text's number and its
    place there. Pieces of a long text overlap by all but one byte of a window."""
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def together() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(part) for *_, part in held])
        ends = np.cumsum(lengths)
        place = np.arange(ends[-1]) + np.repeat([offset for _, offset, _ in held] - (ends - lengths), lengths)
        number = np.repeat([n for n, *_ in held], lengths)
        return np.frombuffer(b"".join(part for *_, part in held), np.uint8), np.repeat(ends, lengths), number, place

    for n, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, PIECE):
            part = text[offset : offset + PIECE + length - 1]
            held.append((n, offset, part))
            size += len(part)
            if size >= PIECE:
                yield together()
                held, size = [], 0
    if held:
        yield together()


def find_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of all texts; in: text_hash, n_bytes and the bytes."""
    for batch in batches:
        text_hash, n_bytes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for data, text_end, number, place in pieces((text.as_py() for text in batch.column(2)), length):
            start, size, copies, least, whole = window_runs(data, text_end, length)
            text = number[start]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(text_hash[text]),
                    pa.array(n_bytes[text]),
                    pa.array(place[start].astype(np.int32)),
                    pa.array(size.astype(np.int32)),
                    pa.array(copies.astype(np.int32)),
                    pa.array(least.view(np.int64)),
                    pa.array(whole.view(np.int64)),
                ],
                names=[*TEXT_KEY, "start", "windows", "copies", "least", "whole"],
            )


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in the order of the bytes from there to the end."""
    n = len(data)
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    first = padded[:n].copy()
    for i in range(1, 8):
        first = first << np.uint64(8) | padded[i : n + i]
    order = np.argsort(first)
    changes = np.r_[True, np.diff(first[order]) != 0]
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(changes, np.arange(n), 0)) + 1
    depth = 8
    while len(open_slots := np.flatnonzero(~(changes & np.r_[changes[1:], True]))):
        suffix = order[open_slots]
        key = rank[suffix] << 32 | rank[np.minimum(suffix + depth, n)]
        sorting = np.argsort(key)
        order[open_slots] = suffix = suffix[sorting]
        key = key[sorting]
        changes[open_slots] = new = np.r_[True, key[1:] != key[:-1]]
        rank[suffix] = np.maximum.accumulate(np.where(new, open_slots, 0)) + 1
        depth *= 2
    return order


def common_prefixes(
    data: np.ndarray, order: np.ndarray, start: np.ndarray, size: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """For every position of ``data`` the suffix before it in ``order``, and how
    many bytes they have in common, up to ``most``; only known for the
    positions from ``start`` on, ``size`` each. All stretches advance together:
    a step forward loses one common byte at most."""
    padded = np.r_[data, np.arange(most + 16).astype(np.uint8)]
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[:, :].copy().view("<u8").ravel()
    previous = np.full(len(data), -1)
    previous[order[1:]] = order[:-1]
    common = np.zeros(len(data), np.int32)
    by_size = np.argsort(-size)
    start, size = start[by_size], size[by_size]
    length = np.zeros(len(start), np.int64)
    for step in range(size[0] if len(size) else 0):
        live = np.searchsorted(-size, -step)  # stretches with more than ``step`` positions
        here, length = start[:live] + step, np.maximum(length[:live] - 1, 0)
        other = previous[here]
        length[other < 0] = 0
        growing = np.flatnonzero(other >= 0)
        while len(growing):
            at = length[growing]
            differ = words[here[growing] + at] ^ words[np.minimum(other[growing] + at, len(words) - 1)]
            same = np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3)
            length[growing] = at = np.minimum(at + same, most)
            growing = growing[(same == 8) & (at < most)]
        common[here] = length
    return previous, common


def stretches(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each stretch of set flags with one owner."""
    at = np.flatnonzero(flags)
    begins = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(owner[at]) != 0)][: len(at)])
    return at[begins], np.diff(np.r_[begins, len(at)])


def search_shard(rows: dict[str, np.ndarray], texts: list[bytes], length: int) -> tuple[pa.RecordBatch, ...]:
    """Repeated windows among the texts of runs, as (text_hash, n_bytes, start,
    windows, ...), and the distinct windows that other shards must compare."""
    data = np.frombuffer(b"".join(text + bytes([BORDER]) for text in texts), np.uint8)
    lengths = np.array([len(text) + 1 for text in texts])
    start, owner = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(texts)), lengths)
    size = lengths - length
    previous, common = common_prefixes(data, suffix_array(data), start, size, length)
    again = np.flatnonzero(common >= length)
    repeated = np.zeros(len(data), bool)
    repeated[again] = repeated[previous[again]] = True
    at, windows = stretches(repeated, owner)
    run = owner[at]
    found = marks(rows["text_hash"][run], rows["n_bytes"][run], rows["start"][run] + at - start[run], windows)

    out = []
    shared = np.flatnonzero((rows["shards"] > 1)[owner] & (common < length) & (np.arange(len(data)) < (start + size)[owner]))
    if len(shared):
        prints = window_hashes(short_hashes(data, length), shared, length)
        for least in np.unique(rows["least"][owner[shared]]):
            mine = rows["least"][owner[shared]] == least
            order = np.argsort(prints[mine])
            places, sorted_prints = shared[mine][order], prints[mine][order]
            where = np.empty(len(places), LOCATION)
            run = owner[places]
            where["text_hash"], where["n_bytes"] = rows["text_hash"][run], rows["n_bytes"][run]
            where["start"] = rows["start"][run] + places - start[run]
            parts = int(rows["shards"][run[0]])
            bounds = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)
            cuts = np.searchsorted(sorted_prints, bounds)
            for part, (a, b) in enumerate(zip([0, *cuts.tolist()], [*cuts.tolist(), len(places)], strict=True)):
                out.append((int(least), part, sorted_prints[a:b].tobytes(), where[a:b].tobytes()))
    return found, out


MARKS = "text_hash long, n_bytes int, start int, windows int"
SHARED = "least long, part int, prints binary, places binary"


def marks(text_hash: np.ndarray, n_bytes: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    columns = [text_hash.astype(np.int64), *(x.astype(np.int32) for x in (n_bytes, start, windows))]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=[*TEXT_KEY, "start", "windows"])


def search_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``search_shard`` over rows sorted by shard, some whole shards at a time."""
    names = ["least", "shard", "shards", *TEXT_KEY, "start"]
    nothing = marks(*[np.empty(0, np.int64)] * 4)

    def result(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        columns = list(zip(*held, strict=True))
        rows = {name: np.array(column) for name, column in zip(names, columns, strict=False)}
        found, shared = search_shard(rows, columns[-1], length)
        for batch, others in ((found, []), (nothing, shared)):
            n = max(len(batch), len(others))
            left = batch.columns if len(batch) else [pa.nulls(n, field.type) for field in batch.schema]
            right = list(zip(*others, strict=True)) or [[None] * n] * 4
            types = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
            right = [pa.array(column, kind) for column, kind in zip(right, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*left, *right], names=[*TEXT_KEY, "start", "windows", "least", "part", "prints", "places"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if size >= SHARD_BYTES and row[:2] != held[-1][:2]:
                yield from result(held)
                held, size = [], 0
            held.append(row)
            size += len(row[-1])
    if held:
        yield from result(held)


def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that several shards have; in: rows of ``SHARED``, sorted by range."""

    def result(held: list[tuple]) -> pa.RecordBatch:
        lists = [np.frombuffer(prints, np.uint64) for _, _, prints, _ in held]
        everything = np.sort(np.concatenate(lists))
        found = []
        for prints, (*_, places) in zip(lists, held, strict=True):
            copies = np.searchsorted(everything, prints, "right") - np.searchsorted(everything, prints, "left")
            found.append(np.frombuffer(places, LOCATION)[copies > 1])
        where = np.concatenate(found)
        return marks(where["text_hash"], where["n_bytes"], where["start"], np.ones(len(where)))

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if held and row[:2] != held[-1][:2]:
                yield result(held)
                held = []
            held.append(row)
    if held:
        yield result(held)


def repeated_windows(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``MARKS`` of all windows of ``length`` bytes that repeat; ``texts``: text_hash, n_bytes, body."""
    long_texts = texts.where(F.col("n_bytes") >= length).select(*TEXT_KEY, "body")
    runs = written(long_texts.mapInArrow(lambda batches: find_runs(batches, length), f"{MARKS}, copies int, least long, whole long"))
    often = written(runs.groupBy("least").agg(F.sum("copies").alias("n")).where("n > 1").select("least"))
    runs = written(matched(runs, often, ["least"]))

    # Runs are equal or share their string only; of equal ones, one stands for all.
    kinds = written(
        runs.groupBy("least", "whole").agg(F.sum("copies").alias("copies"), *(F.first(c).alias(c) for c in [*TEXT_KEY, "start", "windows"]))
    )
    as_a_whole = runs.join(kinds.where("copies > 1").select("least", "whole"), ["least", "whole"], "left_semi")
    crowds = kinds.groupBy("least").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_runs = (
        kinds.join(crowds, "least")
        .withColumn("shards", F.ceil(F.col("kinds") / SHARD_RUNS).cast("int"))
        .withColumn("shard", F.pmod("whole", "shards").cast("int"))
        .groupBy(*TEXT_KEY)
        .agg(F.collect_list(F.struct("least", "shard", "shards", "start", "windows")).alias("runs"))
    )
    cut = matched(long_texts, written(open_runs), TEXT_KEY).select(*TEXT_KEY, "body", F.explode("runs").alias("run"))
    cut = cut.select("run.least", "run.shard", "run.shards", *TEXT_KEY, "run.start", F.expr(f"substring(body, run.start + 1, run.windows + {length - 1})").alias("body"))
    # Copies of a text have the same runs; one of each is enough to search.
    cut = cut.groupBy("least", "shard", "shards", *TEXT_KEY, "start").agg(F.first("body").alias("body"))
    shards = cut.repartition("least", "shard").sortWithinPartitions("least", "shard")
    searched = written(shards.mapInArrow(lambda batches: search_shards(batches, length), f"{MARKS}, {SHARED}"))
    between = searched.where("least is not null").select("least", "part", "prints", "places")
    between = between.repartition("least", "part").sortWithinPartitions("least", "part")
    columns = [*TEXT_KEY, "start", "windows"]
    return (
        as_a_whole.select(*TEXT_KEY, "start", F.expr("windows * copies").alias("windows"))
        .unionByName(searched.where("least is null").select(columns))
        .unionByName(between.mapInArrow(merge_shards, MARKS))
    )


def cut_out(
    text: bytes, runs: list[tuple[int, int]], length: int, least_words: int, characters: bool
) -> tuple[list[dict[str, int]], bytes]:
    """The removed stretches of a text, from and to a byte, and what is left.
    Stretches of fewer than ``least_words`` words stay. With ``characters``, none is
    cut in two: they go as a whole."""
    removed: list[dict[str, int]] = []
    for start, windows in sorted(runs):
        end = start + windows + length - 1
        while characters and text[start] & 0xC0 == 0x80:
            start -= 1
        while characters and end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        if removed and start <= removed[-1]["end"]:
            removed[-1]["end"] = max(end, removed[-1]["end"])
        else:
            removed.append({"start": start, "end": end})
    if least_words:
        removed = [part for part in removed if len(text[part["start"] : part["end"]].split()) >= least_words]
    edges = [0, *(edge for part in removed for edge in (part["start"], part["end"])), len(text)]
    return removed, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(
    docs: DataFrame,
    keep: tuple[str, ...] = ("doc_id",),
    text: str = "text",
    length: int = LENGTH,
    least_words: int = 0,
    whole_characters: bool = False,
) -> DataFrame:
    """The columns ``keep`` of every row, ``n_bytes``, ``removed`` (stretches of
    bytes, from ``start`` to before ``end``) and ``left_over``, the other bytes.
    A stretch is removed if strings of ``length`` bytes that repeat cover it, and
    if it has at least ``least_words`` words.
    With ``whole_characters``, the rest is valid text: characters of which a part
    would go are removed with it."""
    body = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body")
    rows = docs.select(*keep, body).select(
        *(F.col(name).alias(f"kept {name}") for name in keep),
        F.xxhash64("body").alias("text_hash"),
        F.octet_length("body").alias("n_bytes"),
        "body",
    )
    found = repeated_windows(rows, length).distinct().groupBy(*TEXT_KEY)
    found = written(found.agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            body, starts, windows = (column.to_pylist() for column in batch.columns[-3:])
            parts = [cut_out(b, list(zip(s or (), w or (), strict=True)), length, least_words, whole_characters) for b, s, w in zip(body, starts, windows, strict=True)]
            removed, left_over = zip(*parts, strict=True) if parts else ((), ())
            columns = [*batch.columns[:-3], pa.array(removed, stretch), pa.array(left_over, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "n_bytes", "removed", "left_over"])

    marked = matched(rows, found, TEXT_KEY, "left").select(*(f"kept {name}" for name in keep), "n_bytes", "body", "starts", "windows")
    fields = with_fields(docs.select(*keep), len(keep), "n_bytes int, removed array<struct<start: int, end: int>>, left_over binary")
    return marked.mapInArrow(cut, fields)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to repeated passages, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, root, "documents"))
    removed = "aggregate(removed, 0L, (n, part) -> n + part.end - part.start)"
    return cut.select(
        "doc_id",
        F.col("n_bytes").cast("long").alias("n_bytes"),
        F.expr(removed).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("left_over", 256).alias("kept_sha256"),
    )
