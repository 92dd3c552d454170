"""Judging models on past years and against the one in service; new movies; reasons for recommendations."""

from __future__ import annotations

import math

import pytest
from reelrank.operators.factors import compare_models
from reelrank.operators.new_items import vectors_from_text
from reelrank.plans import training


def test_new_movies_lie_between_their_text_neighbours(spark):
    catalogue = spark.createDataFrame(
        [(1, "Red Harbor", "War"), (2, "Blue Harbor", "War"), (3, "Red Harbor", "War"), (4, "Elsewhere", "Drama"), (5, "No Genre Harbor", None)],
        "movie_id int, title string, genres string",
    )
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id int, features array<float>")
    found = {r.id: r.features for r in vectors_from_text(catalogue, items, width=2).collect()}
    assert found.keys() == {3}
    assert found[3][0] > found[3][1] > 0 and math.isclose(sum(found[3]), 1)


def test_models_are_compared_on_rows_that_both_know(spark):
    table = lambda *rows: spark.createDataFrame(list(rows), "id int, features array<float>")
    pairs = spark.createDataFrame([(1, 1, 3.0), (1, 1, 5.0), (2, 1, 1.0)], "user_id int, movie_id int, rating double")
    a, b = (table((1, [2.0]), (2, [1.0])), table((1, [2.0]))), (table((1, [1.0, 1.0])), table((1, [1.0, 2.0])))
    found = compare_models(pairs, {"a": a, "b": b}).first()
    assert (found.n_scored, tuple(found.a), tuple(found.b)) == (2, (1.0, 1.0), (math.sqrt(2), 1.0))


def test_past_years_and_promotion_of_given_tables(spark, tiny_dir):
    years = training.backtest_by_year(spark, tiny_dir).collect()
    assert [r.year for r in years] == list(range(2016, 2025))
    assert all(a.n_train + a.n_scored + a.n_cold == b.n_train for a, b in zip(years, years[1:]))
    new, served = sorted(training.promote_better_model(spark, tiny_dir).collect())
    assert (new.model, served.model) == ("new", "served")
    assert new.n_scored == served.n_scored and new.n_dropped == served.n_dropped
    assert new.released == (new.rmse < served.rmse) and new.released != served.released
