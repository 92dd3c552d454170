"""Each descriptive report equals its SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from reelrank.operators import analytics as A
from reelrank.plans import reports as R
from tests.conftest import assert_same_rows, duck

CASES = [
    (R.profile_ratings, R.PROFILE_RATINGS_SQL),
    (R.profile_movies, R.PROFILE_MOVIES_SQL),
    (R.movie_stats, R.MOVIE_STATS_SQL),
    (R.popular_movies, R.POPULAR_MOVIES_SQL),
    (R.top_rated_movies, R.TOP_RATED_MOVIES_SQL),
    (R.most_rated_movies, R.MOST_RATED_MOVIES_SQL),
    (R.genre_stats, R.GENRE_STATS_SQL),
    (R.genre_top_rated, R.GENRE_TOP_RATED_SQL),
    (R.ratings_per_year, R.RATINGS_PER_YEAR_SQL),
    (R.rating_histogram, R.RATING_HISTOGRAM_SQL),
    (R.rating_density, R.RATING_DENSITY_SQL),
    (R.first_users, R.FIRST_USERS_SQL),
    (R.genre_cooccurrence, R.GENRE_COOCCURRENCE_SQL),
    (R.favorite_movie, R.FAVORITE_MOVIE_SQL),
    (R.user_activity, R.USER_ACTIVITY_SQL),
    (R.user_genre_affinity, R.USER_GENRE_AFFINITY_SQL),
    (R.release_year_stats, R.RELEASE_YEAR_STATS_SQL),
    (R.rating_conflicts, R.RATING_CONFLICTS_SQL),
    (R.catalogue_gaps, R.CATALOGUE_GAPS_SQL),
    (R.clean_ratings_strict, R.CLEAN_RATINGS_STRICT_SQL),
    (R.clean_movies_strict, R.CLEAN_MOVIES_STRICT_SQL),
    (R.user_rating_drift, R.USER_RATING_DRIFT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, fn, sql):
    assert_same_rows(fn(spark, sf_dir), duck(sf_dir, sql))


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir, sql))


def test_histogram_counts_sum_to_rows(spark, sf_dir):
    hist = R.rating_histogram(spark, sf_dir).toPandas()
    total = R.profile_ratings(spark, sf_dir).collect()[0]["n_rows"]
    assert len(hist) == 10 and int(hist["n_ratings"].sum()) == total


def test_approx_profile_within_bound(spark, sf_dir):
    exact = R.profile_ratings(spark, sf_dir).collect()[0]
    approx = R.approx_profile_ratings(spark, sf_dir).collect()[0]
    assert approx["n_rows"] == exact["n_rows"]
    for c in ("n_users", "n_movies"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    assert approx["min_rating"] == exact["min_rating"] and approx["max_rating"] == exact["max_rating"]


def test_genre_sums_are_taken_where_a_user_s_ratings_meet(spark):
    ratings = spark.createDataFrame([(1, 5, 3.0), (1, 6, 4.0)], "user_id int, movie_id int, rating double")
    items = spark.createDataFrame([(5, "Drama|War|Drama"), (6, "War"), (7, None)], "movie_id int, genres string")
    found = A.user_genre_affinity(ratings, items)
    assert "Exchange hashpartitioning(user_id" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert not [line for line in plan.splitlines() if "Exchange" in line and "genre" in line]
    assert {tuple(r) for r in found.collect()} == {(1, "Drama", 1, 3.0), (1, "War", 2, 3.5)}
