"""Hashed features against MLlib and brute force; splits, factor training and run records."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import  StopWordsRemover
from pyspark.sql import functions as F
from reelrank.plans import features as FT
from reelrank.plans import training as TR
from tests.conftest import assert_same_rows, duck


def test_stop_words_of_the_sql_are_those_of_mllib(spark):
    assert list(FT.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_splits_and_baseline_match_sql(spark, sf_dir):
    assert_same_rows(TR.split_ratings_hash(spark, sf_dir), duck(sf_dir, TR.SPLIT_RATINGS_HASH_SQL))
    assert_same_rows(TR.split_counts(spark, sf_dir), duck(sf_dir, TR.SPLIT_COUNTS_SQL))
    assert_same_rows(TR.mean_baseline_errors(spark, sf_dir), duck(sf_dir, TR.MEAN_BASELINE_ERRORS_SQL))
    assert_same_rows(TR.load_ratings(spark, sf_dir), duck(sf_dir, TR.LOAD_RATINGS_SQL))
    assert_same_rows(TR.cold_start_report(spark, sf_dir), duck(sf_dir, TR.COLD_START_REPORT_SQL))
    assert_same_rows(TR.load_movies(spark, sf_dir), duck(sf_dir, TR.LOAD_MOVIES_SQL))


def test_two_stage_split_shares(spark, sf_dir):
    df = TR.split_ratings_two_stage(spark, sf_dir)
    counts = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    total = sum(counts.values())
    assert total == duck(sf_dir, TR.LOAD_RATINGS_SQL).shape[0]
    for name, share in (("train", 0.8), ("val", 0.1), ("test", 0.1)):
        assert abs(counts[name] / total - share) <= 0.01


def test_run_records_match_sql(spark, sf_dir):
    assert_same_rows(TR.latest_best_params(spark, sf_dir), duck(sf_dir, TR.LATEST_BEST_PARAMS_SQL))
    assert_same_rows(TR.run_grid_results(spark, sf_dir), duck(sf_dir, TR.RUN_GRID_RESULTS_SQL))


def test_fit_als_factors_and_quality(spark, sf_dir):
    factors = TR.fit_als(spark, sf_dir).toPandas()
    vecs = np.stack(factors["features"].to_numpy())
    assert vecs.shape[1] == 10 and np.isfinite(vecs).all() and (vecs >= 0).all()
    assert not factors.duplicated(["kind", "id"]).any()
    held = TR.evaluate_holdout(spark, sf_dir).collect()[0]
    base = {r["split"]: r for r in TR.mean_baseline_errors(spark, sf_dir).collect()}
    assert held["rmse_test"] < base["test"]["rmse"]
    assert held["n_scored"] + held["n_dropped"] == base["test"]["n_rows"]


@pytest.mark.parametrize("name", ["split_ratings_hash", "split_counts", "mean_baseline_errors", "cold_start_report",
                                  "latest_best_params", "run_grid_results"])
def test_training_reports_on_odd_rows(spark, odd_dir, name):
    fn = getattr(TR, name)
    sql = getattr(TR, name.upper() + "_SQL")
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir, sql))
