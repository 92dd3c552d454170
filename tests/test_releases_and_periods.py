"""Factor releases and their pointer; profiles of periods from monthly summaries."""

from __future__ import annotations

import pytest

from reelrank.operators.periods import monthly_summaries, profile_periods
from reelrank.plans import reports
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_periods_match_exact_counts(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = {(str(r.month), r.n_months): r for r in reports.profile_rating_periods(spark, base).collect()}
    exact = {(str(r.month)[:10], r.n_months): r for r in duck(base, reports.PROFILE_RATING_PERIODS_SQL).itertuples()}
    assert found.keys() == exact.keys()
    for key, r in found.items():
        e = exact[key]
        assert (r.n_ratings, r.min_rating, r.max_rating) == (e.n_ratings, e.min_rating, e.max_rating)
        assert abs(r.n_users - e.n_users) <= 0.05 * e.n_users and abs(r.n_movies - e.n_movies) <= 0.05 * e.n_movies


def test_later_ratings_leave_earlier_periods_alone(spark):
    day = 86_400
    old = [(1, 1, 4.0, 0), (2, 1, 3.0, 40 * day), (1, 2, 5.0, 41 * day)]
    ratings = lambda rows: spark.createDataFrame(rows, "user_id int, movie_id int, rating double, ts long")
    before = monthly_summaries(ratings(old))
    # The new month's summary joins the stored ones.
    after = before.unionByName(monthly_summaries(ratings([(1, 3, 1.0, 330 * day), (9, 9, 1.0, -5), (9, 9, 1.0, 253402300800)])))
    rows = lambda s: {(str(r.month), r.n_months): (r.n_ratings, r.n_users, r.n_movies, r.min_rating, r.max_rating) for r in profile_periods(s).collect()}
    first, second = rows(before), rows(after)
    assert first.items() <= second.items()
    assert first["1970-02-01", 3] == (3, 2, 2, 3.0, 5.0) and first["1970-02-01", 1] == (2, 2, 2, 3.0, 5.0)
    assert second["1970-11-01", 12] == (4, 2, 3, 1.0, 5.0) and second["1970-11-01", 3] == (1, 1, 1, 1.0, 1.0)
