"""Vectors for unknown users against a brute-force solver."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from reelrank.operators.fold_in import fold_in, solve_nonnegative


def least_loss(q: np.ndarray, r: np.ndarray, reg: float) -> float:
    """The least loss over all choices of entries that may be above 0."""
    width, best = q.shape[1], float((r**2).sum())
    for n in range(1, width + 1):
        for free in combinations(range(width), n):
            part = q[:, free]
            x = np.linalg.solve(part.T @ part + reg * len(r) * np.eye(n), part.T @ r)
            if (x >= 0).all():
                best = min(best, float(((r - part @ x) ** 2).sum() + reg * len(r) * (x**2).sum()))
    return best


def test_losses_are_the_least_possible(spark):
    rng = np.random.default_rng(4)
    # Vectors with negative entries, so that some entries of the solutions are 0.
    q = np.vstack([rng.normal(size=(30, 4)), np.zeros((1, 4)), rng.normal(size=(1, 4)) * 1e3]).astype(np.float32)
    items = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(q)], "id int, features array<float>")
    rated = {u: rng.integers(0, 32, size=n) for u, n in enumerate([1, 2, 3, 10, 500, 3000])}
    rated[90] = np.array([30, 30])
    rows = [(u, int(m), float(rng.integers(1, 11) / 2)) for u, movies in rated.items() for m in movies]
    rows.append((91, 999, 5.0))
    found = {r.user_id: r for r in fold_in(spark.createDataFrame(rows, "user_id int, movie_id int, rating double").repartition(5), items, width=4).collect()}
    assert found.keys() == rated.keys()
    for user, r in found.items():
        own = [(m, v) for u, m, v in rows if u == user]
        vectors, ratings, x = q[[m for m, _ in own]].astype(float), np.array([v for _, v in own]), np.array(r.features)
        assert r.n_ratings == len(own) and (x >= 0).all()
        loss = ((ratings - vectors @ x) ** 2).sum() + 0.1 * len(own) * (x**2).sum()
        assert r.loss == pytest.approx(loss, rel=1e-6)
        assert loss <= least_loss(vectors, ratings, 0.1) * (1 + 1e-6)


def test_ratings_travel_to_their_user_and_not_sums(spark):
    items = spark.createDataFrame([(1, [1.0, 2.0])], "id int, features array<float>")
    ratings = spark.createDataFrame([(7, 1, 4.0)], "user_id int, movie_id int, rating double")
    plan = fold_in(ratings, items, width=2)._jdf.queryExecution().executedPlan().toString()
    by_user = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert len(by_user) == 1 and "REPARTITION_BY_COL" in by_user[0]


def test_solver_on_nearly_dependent_columns():
    q = np.array([[1.0, 1.0 + 1e-6], [2.0, 2.0]])
    h = (q.T @ q + 1e-3 * np.eye(2))[None]
    b = (q.T @ np.array([1.0, 2.0]))[None]
    x = solve_nonnegative(h, b, np.array([5.0]), np.array([1e-3]))[0]
    assert np.allclose(h[0] @ x, b[0], atol=1e-4)
