"""The stages on a small corpus made up for the test: what must go goes, clean
documents stay with their columns."""

import os
import random

import pytest

import corpus_pipeline
from periodlens.llm.tables import written

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijé", k=rng.randrange(2, 9))) for _ in range(n))
    clean = {i: prose(90) for i in range(20)}
    passage, item = prose(110), prose(30)
    texts = clean | {
        20: prose(100).replace(" ", " ### "),
        21: None,
        22: "",
        23: clean[3],
        24: clean[4] + " more",
        25: prose(200) + passage + prose(200),
        26: prose(200) + passage + prose(200),
        27: prose(60) + " " + item + " " + prose(60),
    }
    rows = [(i, text, "en", "s", len(text or ""), "kept") for i, text in texts.items()] + [(5, clean[5], "en", "s", 1, "x")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, `own words` string"
    root = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, written(stage(spark, docs, root))
        kept[name] = sorted(row.doc_id for row in docs.collect())
        if name != "tokenisation":
            assert docs.columns == columns
        if name == "repeated passages":
            left = {row.doc_id: row for row in docs.collect()}
    assert kept["quality rules"] == sorted([*range(20), 5, 23, 24, 25, 26, 27])
    assert kept["near duplicates"] == [*range(20), 25, 26, 27]
    assert kept["repeated passages"] == [*range(20), 25, 26, 27]
    assert all(passage not in left[i].text and left[i].n_chars == len(left[i].text) for i in (25, 26))
    assert {i: left[i].text for i in range(20)} == clean
    assert kept["tokenisation"] == kept["benchmark decontamination"] == [*range(20), 25, 26]
    assert all(row.restored and row["own words"] in ("kept", "x") for row in docs.collect())
    assert corpus_pipeline.run(spark, root).count() == docs.count()


def test_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
