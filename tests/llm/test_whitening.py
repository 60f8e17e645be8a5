"""Whitening against numpy's eigenvectors of the covariance, repeated and odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from floorline.llm import whitening

VECTORS = "id long, x array<long>, n string, place int"


def slow_whitening(vectors: list[list[int]], components: int):
    """Components and their shares from the covariance of the distinct vectors."""
    x = np.array(sorted(set(map(tuple, vectors))), np.int64)
    centred = (x * len(x) - x.sum(axis=0)) / len(x)
    values, columns = np.linalg.eigh(centred.T @ centred / len(x))
    return len(x), x.sum(axis=0), values[::-1][:components], columns[:, ::-1][:, :components], values.sum()


def check(rows: dict[int, list[int]], got: dict, components: int) -> None:
    n, sums, values, columns, total = slow_whitening(list(rows.values()), components)
    assert got.keys() == rows.keys()
    signs = None
    for key, x in rows.items():
        r, centred = got[key], np.array(x) * n - sums
        want = centred / n @ columns / np.sqrt(values)
        have = np.array(r["whitened"])
        if signs is None and np.abs(want).min() > 1e-6:
            signs = np.sign(want * have)
        assert np.allclose(np.abs(have), np.abs(want), atol=1e-9) and (signs is None or np.allclose(have, want * signs, atol=1e-9))
        assert r["n"] == n and int(r["deviation"]) == sum(int(c) ** 2 for c in centred)
        assert np.allclose(r["explained"], values / total, rtol=1e-10) and r["identity_error"] < 1e-9


@pytest.mark.parametrize(("size", "dimensions"), [(300, 12), (40, 5)])
def test_matches_eigenvectors(spark, size, dimensions):
    rng = np.random.default_rng(size)
    spread = 2.0 ** -np.arange(dimensions) * 4_000 + 20
    x = (rng.standard_normal((size, dimensions)) * spread @ np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]).astype(int) + 1_000_000
    rows = {i: x[i % (size - 10)].tolist() for i in range(size)}  # ten vectors occur twice
    odd = [(-1, None, "a", 1), (-2, [1, None] + [0] * (dimensions - 2), "a", 1), (-3, [], "a", 1), (-4, [1], "a", 1)]
    df = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows.items()] + odd, VECTORS)
    result = whitening.whiten(df, 4)
    assert result.columns == ["id", "place", "n", "deviation", "whitened", "explained", "identity_error"]
    check(rows, {r["id"]: r for r in result.collect()}, 4)


def test_equal_deviations_are_all_found(spark):
    rows = [(2 * i + s, [(1000 if i < 3 else 10) * (2 * s - 1) if i == j else 0 for j in range(8)], "", 1) for i in range(8) for s in (0, 1)]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS), 8).collect()
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[0]["explained"], [1e6 / 3_000_500] * 3 + [100 / 3_000_500] * 5, strict=True))
    assert got[0]["identity_error"] < 1e-9


def test_few_or_no_different_vectors(spark):
    line = [(i, [i, 2 * i, 7], "", 1) for i in range(5)]
    got = whitening.whiten(spark.createDataFrame(line, VECTORS)).collect()
    assert all(len(r["whitened"]) == 1 and math.isclose(abs(r["whitened"][0]), abs(r["id"] - 2) / math.sqrt(2), abs_tol=1e-9) for r in got)
    same = whitening.whiten(spark.createDataFrame([(1, [3, 4], "", 1)] * 3, VECTORS)).collect()
    assert [(r["n"], int(r["deviation"]), r["whitened"]) for r in same] == [(1, 0, [])] * 3
    huge = whitening.whiten(spark.createDataFrame([(i, [i * 10**12], "", 1) for i in range(3)], VECTORS)).collect()
    assert {int(r["deviation"]) for r in huge} == {0, 9 * 10**24}
    empty = whitening.whiten(spark.createDataFrame([], VECTORS))
    assert empty.collect() == [] and empty.columns == ["id", "place", "n", "deviation", "whitened", "explained", "identity_error"]
