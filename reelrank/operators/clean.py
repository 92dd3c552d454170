"""Typing and cleaning rules for ratings and the catalogue.

Three cleaning rules are in use, and they compose from the same pieces:

* loaded ratings  -- the loader's rule: ids and rating present, rating a number
  in [0.5, 5.0]; null times and repeated rows stay.
* clean ratings   -- the analytics rule: loaded ratings with a time, one row per
  (user, movie, time) keeping the highest rating.
* strict ratings  -- the exploration rule: no missing value, one row per
  (user, movie, time), no range check.

Every de-duplication picks its survivor by a fixed rule, so the result does not
depend on partitioning or arrival order.  Aggregations are hash aggregates with
map-side partial aggregation, so a hot key (one film holding a large share of
the log, or many copies of one event) collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_MIN = 0.5
RATING_MAX = 5.0


def cast_ratings(df: DataFrame) -> DataFrame:
    """Keep the four rating columns as int, int, double, long; bad values become null."""
    return df.select(
        F.col("user_id").try_cast("int").alias("user_id"),
        F.col("movie_id").try_cast("int").alias("movie_id"),
        F.col("rating").try_cast("double").alias("rating"),
        F.col("ts").try_cast("bigint").alias("ts"),
    )


def cast_items(df: DataFrame) -> DataFrame:
    """Keep the catalogue columns as int, string, string."""
    return df.select(
        F.col("movie_id").try_cast("int").alias("movie_id"),
        F.col("title").cast("string").alias("title"),
        F.col("genres").cast("string").alias("genres"),
    )


def valid_rating(rating: str = "rating", lo: float = RATING_MIN, hi: float = RATING_MAX):
    """A non-null, non-NaN rating inside the closed range."""
    r = F.col(rating)
    return r.isNotNull() & ~F.isnan(r) & (r >= F.lit(lo)) & (r <= F.lit(hi))


def loaded_ratings(raw: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """The loader's rule: typed rows with user, movie and an in-range rating.

    Null times and repeated rows stay; the result is a bag.
    """
    typed = cast_ratings(raw)
    return typed.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & valid_rating("rating", lo, hi)
    )


def dedupe_ratings(df: DataFrame) -> DataFrame:
    """One row per (user, movie, time), keeping the highest rating among the repeats."""
    return df.groupBy("user_id", "movie_id", "ts").agg(F.max("rating").alias("rating")).select(
        "user_id", "movie_id", "rating", "ts"
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Loaded ratings that also have a time, de-duplicated per (user, movie, time)."""
    return dedupe_ratings(loaded_ratings(raw).where(F.col("ts").isNotNull()))


def rated_rows(raw: DataFrame) -> DataFrame:
    """Rows that survive into the clean ratings, before de-duplication.

    Questions that do not depend on multiplicity (which users or movies occur,
    the smallest or largest rating) can use these and skip the de-duplication
    shuffle.
    """
    return loaded_ratings(raw).where(F.col("ts").isNotNull())


def strict_ratings(raw: DataFrame) -> DataFrame:
    """The exploration rule: drop any missing value or NaN, collapse (user, movie, time) repeats.

    There is deliberately no range check.
    """
    typed = cast_ratings(raw)
    kept = typed.dropna(subset=["user_id", "movie_id", "rating", "ts"]).where(~F.isnan("rating"))
    return dedupe_ratings(kept)


def _one_per_movie(df: DataFrame) -> DataFrame:
    """One row per movie id: the smallest title, then the smallest genres with nulls last.

    Spark compares strings by UTF-8 bytes, which is code-point order.  The
    survivor is chosen by ``min`` of a struct, a hash aggregate with partial
    aggregation, so a heavily repeated id does not gather in one task.
    """
    best = df.groupBy("movie_id").agg(
        F.min(F.struct(F.col("title"), F.col("genres").isNull().alias("no_genres"), F.col("genres"))).alias("b")
    )
    return best.select("movie_id", F.col("b.title").alias("title"), F.col("b.genres").alias("genres"))


def catalogue(raw_movies: DataFrame) -> DataFrame:
    """Catalogue rows with a title, one per movie id; null genres stay."""
    typed = cast_items(raw_movies).where(F.col("movie_id").isNotNull() & F.col("title").isNotNull())
    return _one_per_movie(typed)


def strict_catalogue(raw_movies: DataFrame) -> DataFrame:
    """The exploration rule: drop rows with any missing field, then one row per movie id."""
    typed = cast_items(raw_movies).dropna(subset=["movie_id", "title", "genres"])
    return _one_per_movie(typed)


def titled_ids(raw_movies: DataFrame) -> DataFrame:
    """Distinct movie ids that have at least one titled catalogue row."""
    return cast_items(raw_movies).where(F.col("movie_id").isNotNull() & F.col("title").isNotNull()).select("movie_id").distinct()


def select_keys(df: DataFrame, column: str, keys) -> DataFrame:
    """Restrict ``df`` to the given keys: a list (``isin``) or a one-column DataFrame (semi join)."""
    if isinstance(keys, DataFrame):
        k = keys.select(F.col(keys.columns[0]).alias(column)).distinct()
        return df.join(k, column, "left_semi")
    return df.where(F.col(column).isin(list(keys)))


def drop_incomplete(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in the required columns (all columns when none are given) or a NaN there."""
    cols = required or df.columns
    kept = df.dropna(subset=cols)
    for c, t in df.dtypes:
        if c in cols and t in ("double", "float"):
            kept = kept.where(~F.isnan(c))
    return kept


def filter_rating_range(df: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """Keep ratings that are numbers in the closed range [lo, hi]."""
    return df.where(valid_rating("rating", lo, hi))


def dedupe_items(df: DataFrame) -> DataFrame:
    """One catalogue row per movie id: the smallest title, then the smallest genres (nulls last)."""
    return _one_per_movie(df)


def join_items(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add title and genres; ids missing from the catalogue drop out."""
    return df.join(items.select("movie_id", "title", "genres"), "movie_id", "inner")


def label_items(df: DataFrame, items: DataFrame, fallback: bool = False) -> DataFrame:
    """Add title and genres and keep unknown ids: a null title, or ``movieId=<id>`` with ``fallback``."""
    out = df.join(items.select("movie_id", "title", "genres"), "movie_id", "left")
    if fallback:
        out = out.withColumn("title", F.coalesce("title", F.concat(F.lit("movieId="), F.col("movie_id").cast("string"))))
    return out
