import numpy as np
import pytest

from periodlens.llm.whitening import Spectrum, rank_one_update, whiten


def covariance(rows):
    centred = rows - rows.mean(axis=0)
    return centred.T @ centred / len(rows)


def test_updates_equal_a_new_decomposition():
    rng = np.random.default_rng(1)
    vectors = [*rng.normal(size=(40, 7)), np.zeros(7), np.eye(7)[2], np.eye(7)[2], 1e-9 * np.eye(7)[3], 1e6 * rng.normal(size=7)]
    values, axes, whole = np.zeros(7), np.eye(7), np.zeros((7, 7))
    for vector in vectors:
        values, axes = rank_one_update(values, axes, vector)
        whole += np.outer(vector, vector)
        assert np.allclose(axes.T @ axes, np.eye(7), atol=1e-12)
        assert np.allclose(axes * values @ axes.T, whole, rtol=0, atol=1e-12 * max(1, whole.max()))


@pytest.mark.parametrize("sizes", [(1, 2, 3), (100, 1, 50), (5, 500, 1)])
def test_spectrum_of_batches_equals_that_of_all_rows(sizes):
    rows = np.random.default_rng(2).integers(-900, 900, (sum(sizes), 6)) + 100_000
    spectrum = Spectrum.empty(6)
    for part in np.split(rows, np.cumsum(sizes)[:-1]):
        spectrum.add_rows(part)
    assert (spectrum.n, spectrum.sums.tolist()) == (len(rows), rows.sum(axis=0).tolist())
    assert np.allclose(spectrum.vectors * spectrum.values @ spectrum.vectors.T / len(rows), covariance(rows), rtol=1e-9, atol=1e-4)


def whitened(spark, rows, components=3):
    """By key, the whitened values of each row, and one whole result row."""
    schema = "vec_id long, entries array<long>, n string, component string"
    found = whiten(spark.createDataFrame([(key, row, "x", "x") for key, row in rows], schema).repartition(5), components).collect()
    values = {}
    for row in sorted(found, key=lambda row: row.component):
        values.setdefault(row.vec_id, []).append(row.whitened)
    return values, {(row.vec_id, row.component): row for row in found}


def test_whitened_rows_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    entries = (rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) * 200).astype(int) + 100_000
    entries[200:300] = entries[200]  # one vector that many rows share
    rows = [(i, row.tolist()) for i, row in enumerate(entries)]
    values, found = whitened(spark, [*rows, (1000, [1, 2]), (1001, [5])])
    assert set(values) == set(range(400))
    e, axes = np.linalg.eigh(covariance(entries))
    plain = (entries - entries.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(e[::-1][:3])
    ours = np.array([values[i] for i in range(400)])
    assert np.allclose(np.abs(ours), np.abs(plain), atol=1e-8)
    assert np.allclose(covariance(ours), np.eye(3), atol=1e-9)
    sums = entries.sum(axis=0)
    for i in (0, 17, 399):
        row = found[i, 2]
        assert (row.n, int(row.deviation)) == (400, sum(int(400 * x - s) ** 2 for x, s in zip(entries[i].tolist(), sums.tolist(), strict=True)))
        assert row.explained == pytest.approx(e[-2] / e.sum(), rel=1e-9) and row.identity_error < 1e-9


def test_rows_that_do_not_differ_have_no_scale(spark):
    values, found = whitened(spark, [(1, [7, 7]), (1, [7, 7]), (None, [7, 7])])
    assert values == {1: [None] * 4, None: [None] * 2}
    assert found[1, 1].deviation == 0 and found[1, 1].explained == 0 and found[1, 1].identity_error == 0
    values, found = whitened(spark, [(1, [7, 7]), (2, [9, 7])])
    assert values[1][0] == pytest.approx(-values[2][0]) and abs(values[1][0]) == pytest.approx(1)
    assert values[1][1] is None and values[2][1] is None


def test_no_rows(spark):
    assert whitened(spark, []) == ({}, {})
