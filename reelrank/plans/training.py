"""Loading, splitting, factor-model training and evaluation jobs.

The jobs keep the training script's shape -- clean, split, tune, refit, test,
build item features, persist -- but every artifact is a table in the shared
work folder (factors and features as Parquet, run records as JSON partitioned
by run id) rather than pickles on one machine.
"""

from __future__ import annotations

import calendar
import datetime as dt
import logging
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators import als as M
from reelrank.operators import clean as C
from reelrank.operators import factors as FX
from reelrank.operators import splits as SP
from reelrank.operators import text as X
from reelrank.plans.sql_common import CATALOGUE_CTE, LOADED_RATINGS_CTE, SPLIT_BUCKET_SQL
from reelrank.session import run_path, work_dir
from reelrank.sources import read_item_factors, read_movies, read_ratings, read_runs, read_user_factors, write_json_record, write_table
from reelrank.sources.artifacts import read_best_params, read_factors, write_factors, write_item_features, write_run
from reelrank.sources.releases import publish_release
from reelrank.sources.tables import RUNS_SCHEMA

log = logging.getLogger("reelrank")

SEED = 42
TRAIN_RATIO = 0.8
VAL_RATIO = 0.1


def _loaded(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.loaded_ratings(read_ratings(spark, base_dir))


# --- loading ----------------------------------------------------------------

def load_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read raw ratings with the declared schema, apply the loader's rule, write and return the table."""
    raw = read_ratings(spark, base_dir)
    loaded = C.loaded_ratings(raw)
    root = run_path(spark, "ratings_loaded")
    out = write_table(loaded, f"{root}/ratings")
    report = raw.agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_if(
            F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & C.valid_rating("rating")
            & F.col("user_id").try_cast("int").isNotNull() & F.col("movie_id").try_cast("int").isNotNull()
        ).alias("n_kept"),
    ).withColumn("n_dropped", F.col("n_input") - F.col("n_kept"))
    write_json_record(report, f"{root}/report")
    r = spark.read.json(f"{root}/report").collect()[0]
    log.info("load_ratings: kept %d of %d rows, dropped %d", r["n_kept"], r["n_input"], r["n_dropped"])
    return out


LOAD_RATINGS_SQL = f"""
WITH {LOADED_RATINGS_CTE}
SELECT * FROM loaded
"""


def load_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the raw catalogue, keep titled rows, one per movie id, write and return the table."""
    cat = C.catalogue(read_movies(spark, base_dir))
    return write_table(cat, run_path(spark, "movies_loaded"))


LOAD_MOVIES_SQL = f"""
WITH {CATALOGUE_CTE}
SELECT movie_id, title, genres FROM catalogue
"""


# --- splits -----------------------------------------------------------------

def split_ratings_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded hash split of the loaded ratings into train / val / test, independent of partitioning."""
    return SP.hash_split(_loaded(spark, base_dir), TRAIN_RATIO, VAL_RATIO, SEED)


SPLIT_RATINGS_HASH_SQL = f"""
WITH {LOADED_RATINGS_CTE}
SELECT user_id, movie_id, rating, ts,
       CASE WHEN {SPLIT_BUCKET_SQL} < 8000 THEN 'train' WHEN {SPLIT_BUCKET_SQL} < 9000 THEN 'val' ELSE 'test' END AS split
FROM loaded
"""


def split_ratings_two_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training script's split: seeded random train share, then the rest halved into val and test."""
    return SP.two_stage_split(_loaded(spark, base_dir), TRAIN_RATIO, VAL_RATIO, SEED)


def split_ratings_random(spark: SparkSession, base_dir: str) -> DataFrame:
    """One seeded random draw of every loaded rating into train, validation or test."""
    return SP.random_split(_loaded(spark, base_dir), TRAIN_RATIO, VAL_RATIO, SEED)


def split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in total and in each split of the seeded hash split."""
    return SP.split_counts(SP.hash_split(_loaded(spark, base_dir), TRAIN_RATIO, VAL_RATIO, SEED))


SPLIT_COUNTS_SQL = f"""
WITH {LOADED_RATINGS_CTE},
s AS (SELECT CASE WHEN {SPLIT_BUCKET_SQL} < 8000 THEN 'train' WHEN {SPLIT_BUCKET_SQL} < 9000 THEN 'val' ELSE 'test' END AS split FROM loaded)
SELECT 'total' AS split, count(*) AS n_rows FROM s
UNION ALL
SELECT split, count(*) FROM s GROUP BY split
"""


def mean_baseline_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of predicting the training mean on the validation and test splits."""
    labelled = SP.hash_split(_loaded(spark, base_dir), TRAIN_RATIO, VAL_RATIO, SEED)
    m = labelled.where(F.col("split") == "train").agg(F.avg("rating")).collect()[0][0]
    err = F.col("rating") - F.lit(m)
    out = labelled.where(F.col("split").isin("val", "test")).groupBy("split").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"), F.count(F.lit(1)).alias("n_rows")
    )
    return out.select("split", F.lit(m).cast("double").alias("mean_rating"), "rmse", "mae", "n_rows")


MEAN_BASELINE_ERRORS_SQL = f"""
WITH {LOADED_RATINGS_CTE},
s AS (SELECT rating, CASE WHEN {SPLIT_BUCKET_SQL} < 8000 THEN 'train' WHEN {SPLIT_BUCKET_SQL} < 9000 THEN 'val' ELSE 'test' END AS split FROM loaded),
m AS (SELECT avg(rating) AS m FROM s WHERE split = 'train')
SELECT split, m.m AS mean_rating, sqrt(avg((rating - m.m) ^ 2)) AS rmse, avg(abs(rating - m.m)) AS mae, count(*) AS n_rows
FROM s, m WHERE split IN ('val', 'test') GROUP BY split, m.m
"""


def _split_parts(spark: SparkSession, base_dir: str, train: float = TRAIN_RATIO, val: float = VAL_RATIO, seed: int = SEED):
    labelled = SP.hash_split(_loaded(spark, base_dir), train, val, seed)
    return (
        labelled.where(F.col("split") == "train"),
        labelled.where(F.col("split") == "val"),
        labelled.where(F.col("split") == "test"),
    )


# --- single fits --------------------------------------------------------------

def fit_als(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit one non-negative ALS model (rank 10, regParam 0.1, 10 iterations) on the train split; write its factors."""
    train, _, _ = _split_parts(spark, base_dir)
    model = M.fit_als(train, 10, 0.1, 10)
    return write_table(M.factor_tables(model), run_path(spark, "als_factors"), partition_by=["kind"]).select(
        "kind", "id", "features"
    )


def evaluate_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on train plus validation (rank 10, regParam 0.1, 10 iterations) and score the test split."""
    train, val, test = _split_parts(spark, base_dir)
    model = M.fit_als(SP.combine(train, val), 10, 0.1, 10)
    return M.score(model, test).select(
        F.col("rmse").alias("rmse_test"), F.col("mae").alias("mae_test"), "n_scored", "n_dropped"
    )


def recommend_for_users_als(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit ALS on the train split and list every trained user's 10 best movies with titles and genres."""
    train, _, _ = _split_parts(spark, base_dir)
    model = M.fit_als(train, 10, 0.1, 10)
    items = C.catalogue(read_movies(spark, base_dir))
    return M.recommend_for_users(model, items, n=10)


# --- grid search --------------------------------------------------------------

GRID_SCHEMA = T.StructType([
    T.StructField("grid_index", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("rmse_val", T.DoubleType()),
    T.StructField("mae_val", T.DoubleType()),
    T.StructField("n_scored", T.LongType()),
    T.StructField("n_dropped", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("winner", T.BooleanType()),
])


def _grid_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    rows = [tuple(r.get(f.name) for f in GRID_SCHEMA.fields) for r in results]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def tune_als_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit all 18 grid candidates on the train split and report validation RMSE and MAE per candidate."""
    train, val, _ = _split_parts(spark, base_dir)
    return _grid_frame(spark, M.tune(train, val))


# --- run records ------------------------------------------------------------

def _unique_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_runs(spark, base_dir).dropDuplicates(["run_id"])


def latest_best_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winning parameters of the latest successful run; fails when there is none."""
    runs = read_runs(spark, base_dir)
    read_best_params(runs)  # fail early and clearly
    ok = runs.where((F.col("status") == "ok") & F.col("best_params").isNotNull())
    top = ok.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1)
    return top.select(
        "run_id", "started_at", F.col("best_params.rank").alias("rank"),
        F.col("best_params.reg_param").alias("reg_param"), F.col("best_params.max_iter").alias("max_iter"),
    )


LATEST_BEST_PARAMS_SQL = """
SELECT run_id, started_at, best_params.rank AS rank, best_params.reg_param AS reg_param, best_params.max_iter AS max_iter
FROM (SELECT DISTINCT * FROM model_runs)
WHERE status = 'ok' AND best_params IS NOT NULL
ORDER BY started_at DESC, run_id DESC LIMIT 1
"""


def run_grid_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per recorded grid candidate of every training run."""
    runs = _unique_runs(spark, base_dir)
    flat = runs.select("run_id", "status", "started_at", "best_params", F.posexplode("grid_results").alias("grid_index", "g"))
    bp = F.col("best_params")
    is_best = F.coalesce(
        (F.col("g.rank") == bp["rank"]) & (F.col("g.reg_param") == bp["reg_param"]) & (F.col("g.max_iter") == bp["max_iter"]),
        F.lit(False),
    )
    return flat.select(
        "run_id", F.col("grid_index").cast("int").alias("grid_index"), "status", "started_at",
        F.col("g.rank").alias("rank"), F.col("g.reg_param").alias("reg_param"), F.col("g.max_iter").alias("max_iter"),
        F.col("g.rmse_val").alias("rmse_val"), F.col("g.mae_val").alias("mae_val"), is_best.alias("is_best"),
    )


RUN_GRID_RESULTS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM model_runs),
flat AS (
    SELECT run_id, status, started_at, best_params, unnest(grid_results) AS g,
           unnest(generate_series(0, len(grid_results) - 1)) AS grid_index
    FROM runs WHERE len(grid_results) > 0
)
SELECT run_id, CAST(grid_index AS INTEGER) AS grid_index, status, started_at,
       g.rank AS rank, g.reg_param AS reg_param, g.max_iter AS max_iter, g.rmse_val AS rmse_val, g.mae_val AS mae_val,
       coalesce(g.rank = best_params.rank AND g.reg_param = best_params.reg_param AND g.max_iter = best_params.max_iter, false) AS is_best
FROM flat
"""


def refit_best_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retrain the latest recorded winner on train plus validation and report test error."""
    best = read_best_params(read_runs(spark, base_dir))["best_params"]
    train, val, test = _split_parts(spark, base_dir)
    model = M.fit_als(SP.combine(train, val), best["rank"], best["reg_param"], best["max_iter"])
    s = M.score(model, test)
    return s.select(
        F.lit(best["rank"]).cast("int").alias("rank"), F.lit(best["reg_param"]).cast("double").alias("reg_param"),
        F.lit(best["max_iter"]).cast("int").alias("max_iter"),
        F.col("rmse").alias("rmse_test"), F.col("mae").alias("mae_test"), "n_scored", "n_dropped",
    )


# --- end-to-end jobs ----------------------------------------------------------

SUMMARY_SCHEMA = T.StructType([
    T.StructField("best_rank", T.IntegerType()),
    T.StructField("best_reg_param", T.DoubleType()),
    T.StructField("best_max_iter", T.IntegerType()),
    T.StructField("rmse_val_best", T.DoubleType()),
    T.StructField("rmse_test", T.DoubleType()),
    T.StructField("mae_test", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_val", T.LongType()),
    T.StructField("n_test", T.LongType()),
])


def _now():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


CANDIDATE_SCHEMA = T.StructType([
    T.StructField("grid_index", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("rmse_val", T.DoubleType()),
    T.StructField("mae_val", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


def _candidate_recorder(spark: SparkSession, folder: str):
    """Write each newly fitted grid candidate as its own small JSON record."""

    def record(result: dict) -> None:
        if not result.get("reused"):
            row = tuple(result.get(f.name) for f in CANDIDATE_SCHEMA.fields)
            spark.createDataFrame([row], CANDIDATE_SCHEMA).coalesce(1).write.json(f"{folder}/fit={uuid.uuid4().hex}")

    return record


def _read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON records below a folder; none if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).json(path).select(schema.fieldNames())
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _record_run(spark: SparkSession, run: dict) -> None:
    row = tuple(run.get(f.name) for f in RUNS_SCHEMA.fields)
    write_run(spark.createDataFrame([row], RUNS_SCHEMA), f"{work_dir(spark)}/runs")


def _new_run(**settings) -> dict:
    """Record of a run that begins now, with the default settings where none are given."""
    started = _now()
    run = {
        "run_id": "run-" + started.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8], "seed": SEED, "train_ratio": TRAIN_RATIO,
        "val_ratio": VAL_RATIO, "refit": True, "num_features": X.DEFAULT_NUM_FEATURES,
    }
    return run | {k: v for k, v in settings.items() if k in run and v is not None} | {"started_at": started, "status": "running"}


def _train(spark: SparkSession, base_dir: str, run: dict, done: dict) -> tuple[DataFrame, list[dict]]:
    """Fit the candidates that aren't done, refit the winner, score test, build item features, persist the run."""
    train, val, test = _split_parts(spark, base_dir, run["train_ratio"], run["val_ratio"], run["seed"])
    _record_run(spark, run)
    recorder = _candidate_recorder(spark, f"{work_dir(spark)}/candidates/{run['run_id']}")
    results = M.tune(train, val, done=done, on_result=recorder, seed=run["seed"])
    best = M.select_best(results)
    fit_rows = SP.combine(train, val) if run["refit"] else train
    model = M.fit_als(fit_rows, best["rank"], best["reg_param"], best["max_iter"], seed=run["seed"])
    errors = M.score_values(model, test)
    root = run_path(spark, f"training/{run['run_id']}")
    write_factors(model.userFactors, model.itemFactors, root)
    toks = X.tokens(C.catalogue(read_movies(spark, base_dir)))
    write_item_features(X.hashed_tfidf(toks, run["num_features"]), f"{root}/tfidf_features")
    _record_run(spark, run | {
        "ended_at": _now(), "status": "ok", "best_params": (best["rank"], best["reg_param"], best["max_iter"]),
        "rmse_val_best": best["rmse_val"], "rmse_test": errors["rmse"], "mae_test": errors["mae"],
        "grid_results": [(r["rank"], r["reg_param"], r["max_iter"], r["rmse_val"], r["mae_val"]) for r in results],
        "saved_paths": (f"{root}/user_factors", f"{root}/item_factors", f"{root}/tfidf_features"),
    })
    row = (best["rank"], best["reg_param"], best["max_iter"], best["rmse_val"], errors["rmse"], errors["mae"],
           train.count(), val.count(), test.count())
    return spark.createDataFrame([row], SUMMARY_SCHEMA), results


def train_als_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, hash-split, tune 18 candidates, refit the winner, test, build features, persist the run."""
    return _train(spark, base_dir, _new_run(), {})[0]


def resume_train_als_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finish the latest interrupted run: reuse its recorded candidates, fit the rest, refit and persist.

    Runs are looked up in the given records and in those of this work folder.
    The latest one that never ended well is taken up with its own seed, split
    ratios and refit flag; candidates with a finite error aren't fitted again.
    Without such a run a new one is trained.
    """
    runs = _unique_runs(spark, base_dir).unionByName(_read_if_written(spark, f"{work_dir(spark)}/runs", RUNS_SCHEMA))
    ended = runs.where(F.col("status") == "ok").select("run_id")
    last = runs.join(ended, "run_id", "left_anti").orderBy(F.col("started_at").desc(), F.col("run_id").desc()).first()
    run, known = _new_run(**(last.asDict() if last else {})), []
    if last:
        known = (last["grid_results"] or []) + _read_if_written(spark, f"{work_dir(spark)}/candidates/{run['run_id']}", CANDIDATE_SCHEMA).collect()
    done = {
        M.Params(g["rank"], g["reg_param"], g["max_iter"]): {
            "rmse_val": g["rmse_val"], "mae_val": g["mae_val"], "n_scored": None, "n_dropped": None, "status": "ok",
        }
        for g in known if M._finite(g["rmse_val"])
    }
    summary, results = _train(spark, base_dir, run, done)
    n_reused = sum(1 for r in results if r.get("reused"))
    return summary.select(
        F.lit(run["run_id"]).alias("run_id"), "*", F.lit(n_reused).cast("int").alias("n_reused"),
        F.lit(len(results) - n_reused).cast("int").alias("n_fitted"),
    )


EVAL_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("rmse_test", T.DoubleType()),
    T.StructField("mae_test", T.DoubleType()),
    T.StructField("n_scored", T.LongType()),
    T.StructField("n_dropped", T.LongType()),
])


def evaluate_params(spark: SparkSession, base_dir: str, params: M.Params) -> dict:
    """Retrain ``params`` on the training split plus validation and score the test split.

    Uses the same seeded hash split as the training job, so the same
    parameters reproduce the training job's test metrics.
    """
    train, val, test = _split_parts(spark, base_dir)
    model = M.fit_als(SP.combine(train, val), params.rank, params.reg_param, params.max_iter)
    return M.score_values(model, test)


def evaluate_als_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the latest winning parameters, re-split, retrain on train plus validation, score test, record it."""
    run = read_best_params(read_runs(spark, base_dir))
    best = run["best_params"]
    s = evaluate_params(spark, base_dir, M.Params(best["rank"], best["reg_param"], best["max_iter"]))
    row = (run["run_id"], best["rank"], best["reg_param"], best["max_iter"], s["rmse"], s["mae"],
           s["n_scored"], s["n_dropped"])
    out = spark.createDataFrame([row], EVAL_SCHEMA)
    write_json_record(out.withColumn("evaluated_at", F.current_timestamp()), f"{work_dir(spark)}/evaluations")
    return out


def cold_start_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per held-out split, rows whose user or movie never occurs in the training split.

    These are the rows a factor model trained on the split cannot score; the
    report sizes the cold-start drop before any model is fitted.
    """
    labelled = SP.hash_split(_loaded(spark, base_dir), TRAIN_RATIO, VAL_RATIO, SEED)
    train = labelled.where(F.col("split") == "train")
    users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    movies = train.select("movie_id").distinct().withColumn("_m", F.lit(True))
    held = labelled.where(F.col("split") != "train").join(users, "user_id", "left").join(movies, "movie_id", "left")
    no_u, no_m = F.col("_u").isNull(), F.col("_m").isNull()
    return held.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(no_u).alias("n_unseen_user"),
        F.count_if(no_m).alias("n_unseen_movie"),
        F.count_if(no_u | no_m).alias("n_cold"),
    )


COLD_START_REPORT_SQL = f"""
WITH {LOADED_RATINGS_CTE},
s AS (SELECT *, CASE WHEN {SPLIT_BUCKET_SQL} < 8000 THEN 'train' WHEN {SPLIT_BUCKET_SQL} < 9000 THEN 'val' ELSE 'test' END AS split FROM loaded),
tu AS (SELECT DISTINCT user_id FROM s WHERE split = 'train'),
tm AS (SELECT DISTINCT movie_id FROM s WHERE split = 'train')
SELECT split, count(*) AS n_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM tu)) AS n_unseen_user,
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM tm)) AS n_unseen_movie,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM tu) OR movie_id NOT IN (SELECT movie_id FROM tm)) AS n_cold
FROM s WHERE split <> 'train' GROUP BY split
"""


BACKTEST_YEARS = range(2016, 2025)


def backtest_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well a model trained on the ratings before each year would have predicted that year."""
    clean = C.clean_ratings(read_ratings(spark, base_dir))
    # Rows count as of the year before the first one if they are older; later ones aren't needed.
    starts = [calendar.timegm((year, 1, 1, 0, 0, 0)) for year in (*BACKTEST_YEARS, BACKTEST_YEARS.stop)]
    year = sum(((F.col("ts") >= start).cast("int") for start in starts), F.lit(BACKTEST_YEARS.start - 1))
    # Stored by year, so that each fit reads the years before it only.
    dated = clean.withColumn("year", year).where(F.col("year") < BACKTEST_YEARS.stop)
    stored = write_table(dated.repartition("year", F.pmod(F.col("user_id"), F.lit(16))), run_path(spark, "ratings_by_year"), partition_by=["year"])
    results = M.backtest(stored, BACKTEST_YEARS, M.Params(10, 0.1, 10))
    schema = "year int, n_train bigint, n_scored bigint, n_cold bigint, rmse double, mae double, rmse_mean double"
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in results], schema)


def promote_better_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a model with the latest winning parameters; release it if it beats the exported one on held-out ratings.

    Both are judged on the test rows that both can score.  The new model's
    tables and a record of the decision are written either way.
    """
    best = read_best_params(read_runs(spark, base_dir))["best_params"]
    train, val, test = _split_parts(spark, base_dir)
    model = M.fit_als(SP.combine(train, val), best["rank"], best["reg_param"], best["max_iter"])
    path = run_path(spark, "model_candidates")
    write_factors(model.userFactors, model.itemFactors, path)
    new, served = read_factors(spark, path), (read_user_factors(spark, base_dir), read_item_factors(spark, base_dir))
    width = FX.model_width(*served)
    found = FX.compare_models(test, {"new": new, "served": tuple(FX.valid_factors(table, width) for table in served)}).first()
    n_scored = found["n_scored"]
    wins = n_scored > 0 and found["new"]["rmse"] < found["served"]["rmse"]
    if wins:
        failed = publish_release(*new, read_movies(spark, base_dir), os.path.join(work_dir(spark), "factor_releases"), os.path.basename(path))
        if failed:
            raise RuntimeError(f"the new model is better but failed its release checks: {', '.join(failed)}")
    n_dropped = test.count() - n_scored
    rows = [(name, *found[name], n_scored, n_dropped, (name == "new") == wins) for name in ("new", "served")]
    out = spark.createDataFrame(rows, "model string, rmse double, mae double, n_scored bigint, n_dropped bigint, released boolean")
    settings = {"candidate": path, "rank": best["rank"], "reg_param": best["reg_param"], "max_iter": best["max_iter"]}
    record = out.withColumns({name: F.lit(value) for name, value in settings.items()}).withColumn("decided_at", F.current_timestamp())
    write_json_record(record, f"{work_dir(spark)}/promotions")
    return out
