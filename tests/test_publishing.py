"""Merged catalogue entries and the dataset to share."""

from __future__ import annotations

import glob

import pytest

from reelrank.operators.anonymous import number_users
from reelrank.operators.duplicates import move_ratings, same_movies
from reelrank.plans import publishing as P
from reelrank.sources.csv_files import read_csv, write_csv
from tests.conftest import assert_same_rows, duck

CASES = [(P.merge_duplicate_movies, P.MERGE_DUPLICATE_MOVIES_SQL), (P.export_public_dataset, P.EXPORT_PUBLIC_DATASET_SQL)]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, request, folder, fn, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, base), duck(base, sql))


def test_titles_typed_differently_are_one_movie(spark):
    titles = {1: "Harbor, The (1950)", 2: "the  HARBOR (1950) ", 3: "The Harbor", 4: "The Harbor", 5: "Harbor Harbor The (1950)", 6: "The Harbor (1951)"}
    catalogue = spark.createDataFrame(list(titles.items()), "movie_id int, title string")
    merged = same_movies(catalogue, spark.createDataFrame([(1, 2), (2, 5), (4, 1)], "movie_id int, n long"))
    assert {r.movie_id: tuple(r)[1:] for r in merged.collect()} == {1: (2, 2, 7), 2: (2, 5, 7), 3: (3, 0, 0), 4: (4, 1, 1), 5: (5, 0, 0), 6: (6, 0, 0)}
    log = spark.createDataFrame([(7, 1, 3.0), (7, 1, 3.0), (8, None, None), (9, 99, 1.0)], "user_id int, movie_id int, rating double")
    assert sorted(map(str, (tuple(r) for r in move_ratings(log, merged).collect()))) == ["(7, 2, 3.0)", "(7, 2, 3.0)", "(8, None, None)", "(9, 99, 1.0)"]


def test_csv_parts_are_one_file_and_read_back_the_same(spark, tmp_path):
    odd = ["", " ", "a,b", 'say "hi"', '"', "two\nlines", "cr\rlf\r\n", "\\", "back\\\"slash", "é漢", None, "id", "#x", "'", " pad "]
    df = spark.createDataFrame([(k, t, k / 2) for k, t in enumerate(odd * 20)], "id long, text string, x double").repartition(5)
    path = str(tmp_path / "file.csv")
    write_csv(df, path, ["id"])
    joined = b"".join(open(p, "rb").read() for p in sorted(glob.glob(path + "/part-*")))
    assert joined.startswith(b"id,text,x\n0,\"\",0.0\n1, ,0.5\n2,\"a,b\",1.0\n") and joined.count(b"id,text,x") == 1
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_new_numbers_have_no_gaps(spark):
    numbered = number_users(spark.range(3000).withColumnRenamed("id", "user_id"), "s").collect()
    assert sorted(r.new_id for r in numbered) == list(range(1, 3001))
    assert len({r.user_id for r in numbered}) == 3000
