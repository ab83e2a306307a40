"""From a table of documents to tokens for training, in five stages.

Every stage works on all documents that its predecessor kept. Its result is
written to the shared folder and read back by the next, so a run holds no long
plan and a lost executor costs a part of one stage at most.

Defined results: a NULL or empty text doesn't pass the first stage. Repeated rows
are near-duplicates of each other, of which one stays. Further columns of the
documents table are carried through to the last stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.llm import byte_pairs, decontamination, quality_rules, repeated_passages, simhash
from periodlens.llm.tables import matched, read_table, written


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return quality_rules.judge(rows, key="row").where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest key."""
    place = F.struct("doc_id", "_metadata.file_path", "_metadata.row_index")
    found = simhash.near_duplicates(docs.select(place.alias("place"), "text"), shingle_words=3, key="place")
    stay = written(found.where("place = component_id").select("place.file_path", "place.row_index"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "_metadata.file_path", "_metadata.row_index")
    return matched(rows, stay, ["file_path", "row_index"]).select("row.*")


# Over 50 words in a row are more than a common phrase. They take 200 bytes and more
# in all but texts of one- and two-letter words.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 200


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur more than once;
    those with nothing else go."""
    others = tuple(name for name in docs.columns if name != "text")
    cut = repeated_passages.remove_repeats(
        docs, keep=others, length=PASSAGE_BYTES, least_words=PASSAGE_WORDS, whole_characters=True
    )
    cut = cut.withColumn("text", F.col("left_over").cast("string")).where(F.trim("text") != "")
    if "n_chars" in others:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.with_leaks(docs, read_table(spark, sf_dir, "benchmark"), keep=tuple(docs.columns))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    others = [name for name in docs.columns if name != "text"]
    rows = docs.select(F.struct(*others, F.xxhash64("text").alias("text hash")).alias("row"), "text")
    ranks = byte_pairs.default_ranks()
    # Written in between, so that encoders and decoders don't need memory at the same time.
    encoded = written(byte_pairs.encode_documents(rows, ranks, key="row"))
    tokens = byte_pairs.decode_documents(encoded, ranks, key="row")
    return tokens.select(
        *(F.col("row")[name].alias(name) for name in others),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        (F.xxhash64(F.col("decoded").cast("string")) == F.col("row")["text hash"]).alias("restored"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_leaks),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
