"""Near-copies among embeddings, against all pairs of small invented rows."""

from __future__ import annotations

import numpy as np
import pytest

from coinlake.llm import vectors

SCHEMA = "vec_id long, embedding array<double>, label string, copies int, node string"


def _rows(seed: int = 3) -> list[tuple]:
    """Made-up vectors: a large group of near-copies, chains along a circle, exact copies and odd rows."""
    rng = np.random.default_rng(seed)
    centre = rng.standard_normal(16)
    made = [(centre + rng.normal(0, 0.1, 16)).tolist() for _ in range(60)]
    made += [[float(np.cos(i * 0.15)), float(np.sin(i * 0.15)), *[0.0] * 14] for i in range(12)]
    made += [[1e200 * x for x in made[0]], [1e-200 * x for x in made[1]], made[2], made[2], made[2]]
    made += [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf"), *[1.0] * 15], [None, *[1.0] * 15], [1.0] * 5, [1.0] * 5]
    ids = rng.permutation(len(made) * 2).tolist()
    rows = [(ids[i], v, "x" if i % 2 else "y") for i, v in enumerate(made)]
    rows += [(ids[len(made) + i], v, (None, "x", "z")[i % 3]) for i, v in enumerate(made)]
    return [(*row, 1, "extra") for row in rows]


def _linked(a: tuple, b: tuple, least: float) -> bool:
    (_, v, one, *_), (_, w, two, *_) = a, b
    if one is None or one != two or not v or not w or len(v) != len(w) or None in v or None in w:
        return False
    v, w = np.array(v), np.array(w)
    if not np.isfinite(v).all() or not np.isfinite(w).all() or not v.any() or not w.any():
        return False
    v, w = v / np.abs(v).max(), w / np.abs(w).max()
    return v @ w / np.sqrt(v @ v) / np.sqrt(w @ w) >= least


@pytest.mark.parametrize("cell", [1024, 7])
def test_links_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(vectors, "CELL", cell)
    rows = _rows()
    links = [[_linked(a, b, 0.98) and a is not b for b in rows] for a in rows]
    group = list(range(len(rows)))
    for i, near in enumerate(links):
        for j in np.flatnonzero(near):
            group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    expected = sorted((rows[i][0], sum(links[i]), least[group[i]], rows[i][0] == least[group[i]]) for i in range(len(rows)))
    got = vectors.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == expected


def test_rows_without_an_id_and_repeated_ids(spark):
    up, side = [1.0, 0.0], [0.0, 1.0]
    rows = [(None, up, "x"), (4, up, "x"), (4, up, "x"), (None, side, "x"), (None, side, "x"), (None, None, "x")]
    got = vectors.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 1, None, True), (None, 1, None, True), (None, 0, None, True)]))


def test_no_vectors(spark):
    assert vectors.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tables_find_pairs_at_the_limit():
    rng = np.random.default_rng(1)
    tables, bits = vectors.tables_and_bits(5000, 0.98, 1e-3)
    one = rng.standard_normal((4000, 24))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other = rng.standard_normal(one.shape)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    signs = [(v @ vectors._planes(24, tables * bits) > 0).reshape(-1, tables, bits) for v in (one, 0.98 * one + np.sqrt(1 - 0.98 ** 2) * other)]
    assert (signs[0] == signs[1]).all(axis=2).any(axis=1).mean() > 0.995
