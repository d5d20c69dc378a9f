"""Whitened embeddings against numpy's eigenvectors and exact whole-number sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stayflow.llm.spectrum import count_above, leading_pairs
from stayflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def usable(vector):
    return vector is not None and all(c is not None and math.isfinite(c) for c in vector)


def check(rows, got, most=4):
    """``rows`` are ids and vectors; ids that repeat have equal vectors."""
    kept = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in rows if usable(v)}
    fit = np.array(sorted({tuple(x) for x in kept.values()}))
    n, total = len(fit), [int(s) for s in fit.sum(axis=0)]
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c) for i, v in rows if usable(v) for c in range(1, most + 1))
    signs = {}
    for r in got:
        x, value = kept[r.vec_id], values[-r.component]
        expected = (np.array(x) - fit.mean(axis=0)) @ vectors[:, -r.component] / math.sqrt(value)
        sign = signs.setdefault(r.component, np.sign(expected * r.whitened)) if abs(expected) > 1e-6 else signs.get(r.component, 1)
        assert r.whitened == pytest.approx(sign * expected, abs=1e-8)
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x, total, strict=True))
        assert r.explained == pytest.approx(value / values.sum()) and r.identity_error < 1e-8


def test_small_table_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(c) for c in rng.normal(0, [3, 2, 1, 0.5, 0.1])]) for i in range(60)]
    rows += [(100 + i, rows[7][1]) for i in range(30)] + [rows[3], rows[3]]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [float("nan")] * 5), (203, [float("-inf"), 0.0, 0.0, 0.0, 0.0]),
             (204, [-0.0, 0.0, 1e-9, -1e-9, 0.0])]
    got = whiten(spark.createDataFrame([(*r, "clash", 9) for r in rows], SCHEMA)).collect()
    check(rows, got)


def test_stored_embeddings(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet")
    check([(r.vec_id, r.embedding) for r in table.collect()], whiten(table).collect())


def test_tables_without_variance(spark):
    same = [(i, [1.0, 2.0], "", 0) for i in range(3)]
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame(same, SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([*same, (None, [3.0], "", 0)], SCHEMA)).collect()
    assert sorted((r.vec_id is None, r.component, round(abs(r.whitened), 9), round(r.explained, 9)) for r in line) == [(False, 1, 1, 1)] * 3 + [(True, 1, 1, 1)]


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [5, 5, 5, 1, 0], [1, 1 - 1e-9, 1e-3, 1e-6, 0], [7, 0, 0, 0, 0], [-3, 2, 2, -5, 1]])
def test_spectrum(values):
    basis, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))
    for vectors in (basis, np.eye(5)):
        matrix = vectors @ np.diag(np.array(values, float)) @ vectors.T
        matrix = (matrix + matrix.T) / 2
        assert [count_above(matrix, s) for s in (-6, 0.5, 4.5)] == [sum(v > s for v in values) for s in (-6, 0.5, 4.5)]
        found, columns = leading_pairs(matrix, 4)
        expected = sorted((v for v in values if v > 1e-9), reverse=True)[:4]
        assert found == pytest.approx(expected, abs=1e-12)
        assert np.abs(matrix @ columns - columns * found).max() < 1e-10
        assert np.abs(columns.T @ columns - np.eye(len(found))).max() < 1e-10
