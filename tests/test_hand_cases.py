"""Small hand-built tables with awkward rows, checked against values worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.operators import analytics as A
from reelrank.operators import clean as C
from reelrank.operators import factors as FX
from reelrank.operators.blocked import dot_topn, sparse_cosine_topk

RAT = "user_id long, movie_id long, rating double, ts long"


def test_loader_rules_keep_in_range_and_null_time(spark):
    rows = [(1, 1, 0.0, 1), (1, 2, 0.5, 1), (1, 3, 5.0, 1), (1, 4, 5.5, 1), (1, 5, float("nan"), 1),
            (1, 6, None, 1), (1, 7, 3.0, None), (None, 8, 3.0, 1), (1, None, 3.0, 1)]
    got = C.loaded_ratings(spark.createDataFrame(rows, RAT)).orderBy("movie_id").collect()
    assert [(r.movie_id, r.rating) for r in got] == [(2, 0.5), (3, 5.0), (7, 3.0)]
    clean = C.clean_ratings(spark.createDataFrame(rows, RAT)).collect()
    assert sorted(r.movie_id for r in clean) == [2, 3]


def test_catalogue_keeps_text_and_one_row_per_id(spark):
    rows = [(1, 'Tide, The "Return" (1999)', "Drama"), (1, "Zed (2000)", "Comedy"), (2, "Ça (2001)", None),
            (3, None, "Drama"), (2, "Ça (2001)", "Action")]
    cat = C.catalogue(spark.createDataFrame(rows, "movie_id long, title string, genres string")).orderBy("movie_id").collect()
    assert [(r.movie_id, r.title, r.genres) for r in cat] == [
        (1, 'Tide, The "Return" (1999)', "Drama"), (2, "Ça (2001)", "Action")]


def test_year_edge_and_histogram_edge(spark):
    df = spark.createDataFrame([(1, 1, 3.0, 946684799), (1, 2, 3.0, 946684800)], RAT)
    years = {r.year: r.n_ratings for r in A.ratings_by_year(df).collect()}
    assert years == {1999: 1, 2000: 1}
    steps = [(1, i, 0.5 * (i + 1), 1) for i in range(10)]
    hist = A.rating_histogram(spark, C.clean_ratings(spark.createDataFrame(steps, RAT))).collect()
    assert [r.n_ratings for r in hist] == [1] * 10


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(1, 1, 3.0, 1), (2, 1, 3.0, 1)], RAT)
    hist = A.rating_histogram(spark, df).collect()
    assert [r.n_ratings for r in hist] == [2] + [0] * 9


def test_density_integrates_to_about_one(spark):
    rows = [(u, 1, r, 1) for u, r in enumerate([1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 4.0, 5.0])]
    dens = A.rating_density(spark, spark.createDataFrame(rows, RAT), 200).orderBy("k").collect()
    step = dens[1].x - dens[0].x
    area = sum(r.density for r in dens) * step
    assert 0.7 < area < 1.05  # the curve is cut at the lowest and highest rating


def test_favourite_latest_wins_tie(spark):
    df = spark.createDataFrame([(1, 10, 5.0, 10), (1, 20, 5.0, 20), (1, 30, 4.0, 30)], RAT)
    fav = A.favorite_item(df).collect()
    assert fav[0].movie_id == 20 and fav[0].ts == 20


def test_zero_vectors_score_zero_and_are_candidates(spark):
    entries = spark.createDataFrame([(1, "x", 1.0), (2, "x", 2.0)], "row long, col string, val double")
    rows = spark.createDataFrame([(1,), (2,), (3,)], "row long")
    out = {(r.row, r.neighbor): r.score for r in sparse_cosine_topk(entries, rows, 5).collect()}
    assert out[(1, 2)] == pytest.approx(1.0) and out[(1, 3)] == 0.0 and out[(3, 1)] == 0.0 and out[(3, 2)] == 0.0


def test_topn_example(spark):
    users = spark.createDataFrame([(1, [1.0, 2.0])], "id int, features array<float>")
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 0.0])], "id int, features array<float>")
    got = [(r.item, r.score) for r in dot_topn(users, items, 5, width=2).orderBy("rank").collect()]
    assert got == [(2, 2.0), (3, 2.0), (1, 1.0)]


def test_metrics_example(spark):
    users = spark.createDataFrame([(1, [1.0])], "id int, features array<float>")
    items = spark.createDataFrame([(1, [3.0]), (2, [1.0])], "id int, features array<float>")
    pairs = spark.createDataFrame([(1, 1, 2.0, 1), (1, 2, 4.0, 1), (9, 1, 3.0, 1)], "user_id int, movie_id int, rating double, ts long")
    r = FX.scored_errors(pairs, users, items).collect()[0]
    assert r.rmse == pytest.approx(math.sqrt(5)) and r.mae == pytest.approx(2.0)
    assert r.n_scored == 2 and r.n_dropped == 1


def test_bad_factors_are_reported_and_quarantined(spark):
    # Made-up vectors: ragged width, a repeated id, a NaN, a null.
    df = spark.createDataFrame(
        [(1, [1.0, 2.0]), (2, [1.0, 2.0, 3.0]), (3, [1.0, 2.0]), (3, [2.0, 2.0]), (4, [float("nan"), 1.0]), (5, None)],
        "id long, features array<float>",
    )
    h = FX.health_report(df, "user", width=2).collect()[0]
    assert (h.n_rows, h.n_ids, h.n_repeated_ids, h.n_null, h.min_width, h.max_width, h.n_off_width, h.n_non_finite) == (
        6, 5, 1, 1, 2, 3, 1, 1)
    good, bad = FX.serving_tables(df, df.limit(0), 2)
    reasons = {(r.id, r.reason) for r in bad.collect()}
    assert [r.id for r in good.collect()] == [1]
    assert reasons == {(2, "wrong_width"), (3, "repeated_id"), (4, "non_finite"), (5, "null_features")}
    assert good.count() + bad.count() == df.count()


def test_rating_conflicts_flags_disagreement(spark):
    rows = [(1, 1, 3.0, 5), (1, 1, 3.0, 5), (1, 2, 3.0, 5), (1, 2, 4.0, 5), (1, 3, float("nan"), 5), (1, 3, float("nan"), 5)]
    got = {r.movie_id: (r.n_rows, r.n_distinct_ratings, r.conflict, r.min_rating)
           for r in A.rating_conflicts(C.cast_ratings(spark.createDataFrame(rows, RAT))).collect()}
    assert got == {1: (2, 1, False, 3.0), 2: (2, 2, True, 3.0), 3: (2, 1, False, None)}


def test_split_is_independent_of_partitioning(spark, sf_dir):
    from reelrank.operators.splits import hash_split
    from reelrank.sources import read_ratings

    df = C.loaded_ratings(read_ratings(spark, sf_dir))
    a = hash_split(df).groupBy("split").count()
    b = hash_split(df.repartition(13)).groupBy("split").count()
    assert sorted(a.collect()) == sorted(b.collect())
    with pytest.raises(ValueError):
        hash_split(df, 0.9, 0.1)


def test_only_tiles_of_an_over_budget_block_are_sliced(spark):
    """One very long row: its block is sliced, the others are not; lists equal a NumPy brute force."""
    rng = np.random.default_rng(3)
    dense = np.zeros((40, 400))
    dense[0, :300] = rng.integers(1, 11, 300) / 2.0
    for r in range(1, 40):
        dense[r, rng.choice(400, 6, replace=False)] = rng.integers(1, 11, 6) / 2.0
    ids = np.arange(100, 140)
    rr, cc = np.nonzero(dense)
    entries = spark.createDataFrame(
        [(int(ids[a]), int(b), float(dense[a, b])) for a, b in zip(rr, cc)], "row long, col long, val double"
    )
    rows = spark.createDataFrame([(int(i),) for i in ids], "row long")
    got = sparse_cosine_topk(entries, rows, 5, cell_budget=200, max_block=16).toPandas()
    norms = np.linalg.norm(dense, axis=1)
    cos = dense @ dense.T / np.outer(norms, norms)
    for a, q in enumerate(ids):
        want = sorted((-round(float(cos[a, b]), 6), int(ids[b])) for b in range(40) if b != a)[:5]
        mine = got[got.row == q].sort_values("rank")
        assert list(mine.neighbor) == [c for _, c in want]
        assert np.allclose(mine.score, [-s for s, _ in want], atol=1e-6)


def test_every_row_is_copied_to_a_few_tiles_only(spark, monkeypatch):
    """Each copy is shuffled, so 20,000 short rows must not be cut into many blocks."""
    from reelrank.operators import blocked

    sent, spread = [], blocked.spread_tiles

    def counted(tiles, *args):
        sent.append(tiles.count())
        return spread(tiles, *args)

    monkeypatch.setattr(blocked, "spread_tiles", counted)
    entries = spark.range(20_000).select(F.col("id").alias("row"), F.expr("id % 5000 AS col"), F.lit(1.0).alias("val"))
    found = sparse_cosine_topk(entries, entries.select("row"), 1, parallelism=1)
    assert sent[0] <= 3 * 20_000
    assert found.where("score > 0.999 AND neighbor = IF(row < 5000, row + 5000, row % 5000)").count() == 20_000


def test_tiles_scored_in_parts_give_the_same_lists(monkeypatch):
    from reelrank.operators import blocked

    rng = np.random.default_rng(5)
    side, row = np.repeat([0, 1], 600), np.concatenate([rng.integers(0, 90, 600), rng.integers(100, 190, 600)])
    tile = pd.DataFrame({"qb": 0, "cb": 1, "ns": 1, "side": side, "row": row, "col": rng.integers(0, 40, 1200)})
    tile = tile.drop_duplicates(["row", "col"]).assign(val=lambda t: t["col"] % 5 + 1.0)
    lists = lambda: blocked._cosine_tile_fn(4, symmetric=True)(tile).sort_values(["q", "c"]).reset_index(drop=True)
    whole = lists()
    monkeypatch.setattr(blocked, "_SCORE_CHUNK", 700)
    assert whole["q"].nunique() == tile["row"].nunique()
    pd.testing.assert_frame_equal(lists(), whole)
