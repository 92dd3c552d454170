"""Declared schemas and readers for the recommender's input tables.

Every reader declares its schema, so no inference pass runs over the data and
a column of the wrong type fails at once instead of silently changing the
plan.  Parquet is the storage format for tables; the CSV readers cover the
public MovieLens layout (``userId,movieId,rating,timestamp`` and
``movieId,title,genres``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

FACTORS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

PARAMS_TYPE = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("max_iter", T.IntegerType()),
])

GRID_RESULT_TYPE = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("rmse_val", T.DoubleType()),
    T.StructField("mae_val", T.DoubleType()),
])

SAVED_PATHS_TYPE = T.StructType([
    T.StructField("user_factors", T.StringType()),
    T.StructField("item_factors", T.StringType()),
    T.StructField("tfidf_features", T.StringType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("train_ratio", T.DoubleType()),
    T.StructField("val_ratio", T.DoubleType()),
    T.StructField("refit", T.BooleanType()),
    T.StructField("num_features", T.IntegerType()),
    T.StructField("best_params", PARAMS_TYPE),
    T.StructField("rmse_val_best", T.DoubleType()),
    T.StructField("rmse_test", T.DoubleType()),
    T.StructField("mae_test", T.DoubleType()),
    T.StructField("grid_results", T.ArrayType(GRID_RESULT_TYPE)),
    T.StructField("saved_paths", SAVED_PATHS_TYPE),
])

TAGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ts", T.LongType()),
])

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "user_factors": FACTORS_SCHEMA,
    "item_factors": FACTORS_SCHEMA,
    "topn_requests": REQUESTS_SCHEMA,
    "model_runs": RUNS_SCHEMA,
    "tags": TAGS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings")


def read_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def read_user_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_factors")


def read_item_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "item_factors")


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topn_requests")


def read_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_runs")


def read_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tags")


# CSV layout of the public MovieLens files; every field is read as text and
# typed by the cleaning step, so a bad value becomes null instead of an error.
_CSV_RATINGS = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("movieId", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

_CSV_MOVIES = T.StructType([
    T.StructField("movieId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed ratings CSV, columns renamed to the library's names and typed leniently."""
    raw = spark.read.csv(path, header=True, schema=_CSV_RATINGS, quote='"', escape='"', mode="PERMISSIVE")
    return raw.select(
        F.col("userId").try_cast("bigint").alias("user_id"),
        F.col("movieId").try_cast("bigint").alias("movie_id"),
        F.col("rating").try_cast("double").alias("rating"),
        F.col("timestamp").try_cast("bigint").alias("ts"),
    )


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed catalogue CSV; doubled quotes inside quoted titles stay intact."""
    raw = spark.read.csv(path, header=True, schema=_CSV_MOVIES, quote='"', escape='"', multiLine=False)
    return raw.select(
        F.col("movieId").try_cast("bigint").alias("movie_id"),
        F.col("title"),
        F.col("genres"),
    )
