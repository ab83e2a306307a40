from periodlens.llm.tables import hashed_sample, table_bytes


def test_sample_of_a_huge_table_is_not_empty(spark, monkeypatch):
    rows = spark.range(5_000_000)
    assert 900 <= len(hashed_sample(rows, "id", 1000).collect()) <= 1000
    found = len(rows.where("id < 100").collect()), len(hashed_sample(rows.where("id < 100"), "id", 1000).collect())
    assert found == (100, 100)
    monkeypatch.setattr(type(rows), "count", lambda self: 10_000_000_000)
    assert 2 <= len(hashed_sample(rows, "id", 20_000).collect()) <= 30


def test_size_counts_texts_and_lists(spark):
    schema = "a long, b string, c array<long>, d array<struct<x: int, y: int>>"
    small = spark.createDataFrame([(1, None, None, None)] * 10, schema)
    large = spark.createDataFrame([(1, "x" * 1000, [1] * 500, [(1, 2)] * 100)] * 10, schema)
    assert table_bytes(small) < 1000 and table_bytes(large) > 10 * (1000 + 4000 + 800)
    assert table_bytes(small.limit(0)) == 0
