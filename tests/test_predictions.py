"""Predictions for rated pairs: which vectors travel with the ratings."""

from __future__ import annotations

import pytest

from reelrank.operators import factors as FX


@pytest.fixture
def tables(spark):
    pairs = spark.createDataFrame([(1, 5, 3.0), (1, 6, 2.0), (2, 5, 1.0), (3, 5, 4.0)], "user_id int, movie_id int, rating double")
    users = spark.createDataFrame([(1, [1.0, 2.0]), (2, [0.5, 0.0])], "id int, features array<float>")
    return pairs, users, spark.createDataFrame([(5, [1.0, 1.0])], "id int, features array<float>")


def last_join(df) -> str:
    """The outermost join of the optimised plan."""
    return next(line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line)


def test_movies_are_joined_before_users(tables):
    found = FX.predict(*tables)
    assert "user_id" in last_join(found) and "movie_id" not in last_join(found)
    assert {(r.user_id, r.movie_id, r.prediction) for r in found.collect()} == {(1, 5, 3.0), (2, 5, 0.5)}


def test_errors_join_movies_before_users(tables):
    found = FX.scored_errors(*tables)
    assert "user_id" in last_join(found) and "movie_id" not in last_join(found)
    r = found.first()
    assert (r.n_scored, r.n_dropped, r.mae) == (2, 2, 0.25)
