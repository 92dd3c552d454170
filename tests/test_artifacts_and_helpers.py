"""Artifact round trips, factor-table normalisation, labelling helpers and ALS top-N consistency."""

from __future__ import annotations

from datetime import datetime

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from reelrank.functions import explode_genres
from reelrank.operators import clean as C
from reelrank.operators import factors as FX


def test_normalize_factors_finds_columns(spark):
    df = spark.createDataFrame([(7, "a", [1.0, 2.0])], "movieId long, name string, embedding array<double>")
    out = FX.normalize_factors(df).collect()[0]
    assert out.id == 7 and out.features == pytest.approx([1.0, 2.0])
    vec = spark.createDataFrame([(3, Vectors.dense([0.5, 1.5]))], ["uid", "v"])
    out = FX.normalize_factors(vec).collect()[0]
    assert out.id == 3 and out.features == pytest.approx([0.5, 1.5])
    with pytest.raises(ValueError):
        FX.normalize_factors(spark.createDataFrame([("x",)], "name string"))


def test_release_checks_name_what_is_wrong(spark):
    users = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0])], "id long, features array<float>")
    items = spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "id long, features array<float>")
    movies = spark.createDataFrame([(1, None)], "movie_id long, title string")
    found = {r.check_name: r.n_bad for r in FX.release_checks(users, items, movies).collect()}
    assert found == {"user_vectors": 2, "user_width": 2, "item_vectors": 0, "item_width": 0, "same_width": 1, "catalogue": 1}
    good = FX.release_checks(items, items, movies.select("movie_id", F.lit("A").alias("title")))
    assert good.where("passed").count() == 6


def test_labelling_helpers(spark):
    items = spark.createDataFrame([(1, "A (1999)", "Drama|Comedy"), (2, "B", None)], "movie_id int, title string, genres string")
    df = spark.createDataFrame([(1,), (3,)], "movie_id int")
    assert [r.movie_id for r in C.join_items(df, items).collect()] == [1]
    labelled = {r.movie_id: r.title for r in C.label_items(df, items, fallback=True).collect()}
    assert labelled == {1: "A (1999)", 3: "movieId=3"}
    assert sorted(r.genre for r in explode_genres(items).collect()) == ["Comedy", "Drama"]
    rows = spark.createDataFrame([(1, float("nan")), (None, 1.0), (2, 2.0)], "a int, b double")
    assert [r.a for r in C.drop_incomplete(rows).collect()] == [2]
    keys = spark.createDataFrame([(3,), (3,), (9,)], "id int")
    assert [r.movie_id for r in C.select_keys(df, "movie_id", keys).collect()] == [3]
    assert [r.movie_id for r in C.select_keys(df, "movie_id", [1, 9]).collect()] == [1]


def test_csv_readers_keep_awkward_fields(spark):
    import csv

    folder = tempfile.mkdtemp(prefix="csv-")
    movies = [("1", 'Tide, The "Return" (1999)', "Drama|Comedy"), ("2", "Ça ira (2001)", "(no genres listed)"),
              ("3", "Plain (1990)", "")]
    with open(os.path.join(folder, "movies.csv"), "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(["movieId", "title", "genres"])
        w.writerows(movies)
    with open(os.path.join(folder, "ratings.csv"), "w", encoding="utf-8") as fh:
        fh.write("userId,movieId,rating,timestamp\n1,1,4.5,964982703\nx,2,3.0,964982224\n1,3,bad,\n")
    from reelrank.sources import read_movies_csv, read_ratings_csv

    got = {r.movie_id: (r.title, r.genres) for r in read_movies_csv(spark, os.path.join(folder, "movies.csv")).collect()}
    assert got[1] == ('Tide, The "Return" (1999)', "Drama|Comedy")
    assert got[2] == ("Ça ira (2001)", "(no genres listed)")
    rows = read_ratings_csv(spark, os.path.join(folder, "ratings.csv")).orderBy("movie_id").collect()
    assert [(r.user_id, r.movie_id, r.rating, r.ts) for r in rows] == [
        (1, 1, 4.5, 964982703), (None, 2, 3.0, 964982224), (1, 3, None, None)]
    assert C.loaded_ratings(read_ratings_csv(spark, os.path.join(folder, "ratings.csv"))).count() == 1
