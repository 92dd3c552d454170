"""Streaming jobs: final tables equal their batch definitions, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelrank.plans import streams as ST
from reelrank.streaming import jobs as S
from tests.conftest import assert_same_rows, duck

CASES = [
    (ST.stream_ingest_ratings, ST.STREAM_INGEST_RATINGS_SQL),
    (ST.stream_movie_stats, ST.STREAM_MOVIE_STATS_SQL),
    (ST.stream_hourly_rating_counts, ST.STREAM_HOURLY_RATING_COUNTS_SQL),
    (ST.stream_latest_ratings, ST.STREAM_LATEST_RATINGS_SQL),
    (ST.stream_top_rated, ST.STREAM_TOP_RATED_SQL),
    (ST.stream_serve_requests, ST.STREAM_SERVE_REQUESTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir, sql))


def test_a_second_call_reads_only_new_files(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame([(u, 1, 4.0, 100) for u in r], "user_id long, movie_id long, rating double, ts long").coalesce(1)
    table = str(tmp_path / "ratings.parquet")
    rows(1, 2).write.parquet(table)
    first = ST.stream_ingest_ratings(spark, str(tmp_path))
    assert {r.user_id for r in first.collect()} == {1, 2}
    files = set(first.inputFiles())
    assert set(ST.stream_ingest_ratings(spark, str(tmp_path)).inputFiles()) == files
    rows(2, 3).write.mode("append").parquet(table)
    again = ST.stream_ingest_ratings(spark, str(tmp_path))
    assert sorted(r.user_id for r in again.collect()) == [1, 2, 3]
    new = spark.read.parquet(*(set(again.inputFiles()) - files))
    assert [r.user_id for r in new.collect()] == [3]


def _split_source(spark, base_dir: str, parts: int) -> list[str]:
    """Write the ratings table as several files, arrival order shuffled, to feed a stream in steps."""
    from pyspark.sql import functions as F

    src = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(os.path.join(base_dir, "ratings.parquet")).withColumn("_p", F.pmod(F.xxhash64("user_id", "ts"), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(src, f"part{p}")
        df.where(F.col("_p") == p).drop("_p").write.parquet(path)
        paths.append(path)
    return paths


def test_ingest_resumes_exactly_once(spark, tiny_dir):
    import shutil

    parts = _split_source(spark, tiny_dir, 3)
    stream_dir = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    ck = os.path.join(out, "_ck")
    # First run sees two of the three files, then the stream is restarted with the third.
    for i, p in enumerate(parts[:2]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(stream_dir, f"a{i}-{f}"))
    S.ingest_ratings(spark, stream_dir, out, ck)
    first = S.ingested(spark, out).count()
    for f in os.listdir(parts[2]):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(parts[2], f), os.path.join(stream_dir, f"b-{f}"))
    S.ingest_ratings(spark, stream_dir, out, ck)
    S.ingest_ratings(spark, stream_dir, out, ck)  # a restart with nothing new changes nothing
    final = S.ingested(spark, out)
    expected = duck(tiny_dir, ST.STREAM_INGEST_RATINGS_SQL)
    assert first < final.count()
    assert_same_rows(final, expected)


def _feed(parts, stream_dir, tag):
    import shutil

    for f in os.listdir(parts):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(parts, f), os.path.join(stream_dir, f"{tag}-{f}"))


@pytest.mark.parametrize("job,reader,sql", [
    (S.latest_ratings_stream, S.current_latest_ratings, ST.STREAM_LATEST_RATINGS_SQL),
    (S.movie_stats_stream, S.current_movie_stats, ST.STREAM_MOVIE_STATS_SQL),
    (S.hourly_counts_stream, S.current_hourly_counts, ST.STREAM_HOURLY_RATING_COUNTS_SQL),
])
def test_upsert_logs_survive_restarts_and_compaction(spark, tiny_dir, job, reader, sql):
    parts = _split_source(spark, tiny_dir, 3)
    stream_dir = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    ck = os.path.join(out, "_ck")
    for i, p in enumerate(parts):
        _feed(p, stream_dir, f"p{i}")
        job(spark, stream_dir, out, ck, compact_every=2)
    assert os.path.isdir(os.path.join(out, "base"))
    assert_same_rows(reader(spark, out), duck(tiny_dir, sql))


def _check_repeats(spark, folder, job, reader, key, expected):
    """A row that comes again in a later batch changes nothing, and no row is kept in the memory of a running stream."""
    source, out, checkpoint = (str(folder / name) for name in ("in", "out", "checkpoint"))
    for rows in ([(1, 7, 4.0, 3600), (2, 7, 2.0, 3600)], [(1, 7, 4.0, 3600), (3, 7, 3.0, 3601), (3, 7, 3.0, 3601)]):
        spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long").coalesce(1).write.mode("append").parquet(source)
        job(spark, source, out, checkpoint)
    assert sorted(tuple(r) for r in reader(spark, out).select(*key).collect()) == expected
    assert not any(name == "state" for _, folders, _ in os.walk(checkpoint) for name in folders)


def test_movie_stats_keep_no_rows_in_memory(spark, tmp_path):
    _check_repeats(spark, tmp_path, S.movie_stats_stream, S.current_movie_stats, ["movie_id", "n_ratings", "avg_rating"], [(7, 3, 3.0)])


def test_hourly_counts_keep_no_rows_in_memory(spark, tmp_path):
    _check_repeats(spark, tmp_path, S.hourly_counts_stream, S.current_hourly_counts, ["n_ratings", "avg_rating"], [(3, 3.0)])


def test_ingest_keeps_no_rows_in_memory(spark, tmp_path):
    _check_repeats(spark, tmp_path, S.ingest_ratings, S.ingested, S.RATING_COLS, [(1, 7, 4.0, 3600), (2, 7, 2.0, 3600), (3, 7, 3.0, 3601)])


def test_latest_ratings_keep_no_rows_in_memory(spark, tmp_path):
    _check_repeats(spark, tmp_path, S.latest_ratings_stream, S.current_latest_ratings, S.RATING_COLS, [(1, 7, 4.0, 3600), (2, 7, 2.0, 3600), (3, 7, 3.0, 3601)])


def test_leaderboard_keeps_no_rows_in_memory(spark, tmp_path):
    job = lambda *where: S.top_rated_stream(*where, min_ratings=3)
    _check_repeats(spark, tmp_path, job, S.current_top_rated, ["rank", "movie_id", "n_ratings", "avg_rating"], [(1, 7, 3, 3.0)])


def test_ratings_are_brought_together_before_they_are_grouped(spark):
    rows = spark.createDataFrame([(1, 1, 4.0, 100), (1, 1, 4.0, 100), (1, 1, 4.0, None), (1, 1, 4.0, None), (2, 1, 4.0, 100)], S.ROWS_SCHEMA)
    distinct = S._distinct(rows)
    assert sorted(map(tuple, distinct.collect()), key=str) == [(1, 1, 4.0, 100), (1, 1, 4.0, None), (2, 1, 4.0, 100)]
    # Plans are printed from the last step to the first.
    plan = distinct._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    after, before = plan.split("Exchange")
    assert "Aggregate" in after and "Aggregate" not in before
