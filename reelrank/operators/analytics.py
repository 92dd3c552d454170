"""Descriptive reports over ratings and the catalogue.

Inputs are already-cleaned DataFrames (see ``operators.clean``).  Every report
aggregates per movie (or per user) *before* it joins the catalogue, so the join
moves one row per movie instead of one per rating, and the per-movie partial
aggregates absorb a film that holds a large share of all ratings.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import rank_score, rating_year, release_year, split_genres
from reelrank.functions.columns import placeholder_title
from reelrank.operators.topk import top_k, top_k_per_key


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Rows, exact distinct users and movies, lowest and highest rating."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def approx_profile_ratings(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``profile_ratings`` with HyperLogLog++ distinct counts (relative error ``rsd``).

    Memory per task is a fixed-size sketch, whatever the number of users.
    """
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("movie_id", rsd).alias("n_movies"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def profile_items(raw_movies: DataFrame) -> DataFrame:
    """Rows, distinct ids and rows missing a title or genres, over the catalogue as given."""
    return raw_movies.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.count_if(F.col("title").isNull()).alias("n_null_title"),
        F.count_if(F.col("genres").isNull()).alias("n_null_genres"),
    )


def item_stats(ratings: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Rating count and mean per movie, for movies with at least ``min_ratings`` rows."""
    stats = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    return stats.where(F.col("n_ratings") >= min_ratings)


def popular_items(ratings: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Movies with at least ``min_ratings`` rating rows (rows, not distinct users)."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings")).where(
        F.col("n_ratings") >= min_ratings
    )


def top_rated(ratings: DataFrame, items: DataFrame, min_ratings: int = 50, n: int = 20) -> DataFrame:
    """Leaderboard of catalogue movies by mean rating, then count, then id."""
    stats = item_stats(ratings, min_ratings).join(items.select("movie_id", "title"), "movie_id")
    order = [rank_score("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()]
    return top_k(stats, order, n).select("rank", "movie_id", "title", "n_ratings", "avg_rating")


def most_rated(ratings: DataFrame, items: DataFrame, n: int = 20) -> DataFrame:
    """Leaderboard of catalogue movies by rating count, with no support threshold."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    stats = counts.join(items.select("movie_id", "title"), "movie_id")
    order = [F.col("n_ratings").desc(), F.col("movie_id").asc()]
    return top_k(stats, order, n).select("rank", "movie_id", "title", "n_ratings")


def _movie_sums(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )


def genre_cooccurrence(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Movies and ratings for each pair of different genres that a rated movie lists together.

    Ratings are counted per movie first; a movie lists few genres, so its pairs
    are made in place rather than by a join.
    """
    listed = items.where(F.col("genres").isNotNull()).select("movie_id", F.array_sort(F.array_distinct(split_genres("genres"))).alias("g"))
    rated = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).join(listed, "movie_id")
    first = rated.select("n", "g", F.explode("g").alias("genre_a"))
    pairs = first.select("n", "genre_a", F.explode("g").alias("genre_b")).where("genre_a < genre_b")
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_movies"), F.sum("n").alias("n_ratings"))


def genre_stats(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Count and mean per genre; a rating counts once for each listed genre of its movie.

    Sums and counts are taken per movie first, so the join and the explode work
    on one row per movie.
    """
    per_movie = _movie_sums(ratings).join(
        items.where(F.col("genres").isNotNull()).select("movie_id", "genres"), "movie_id"
    )
    per_genre = per_movie.select(F.explode(split_genres("genres")).alias("genre"), "n", "s")
    out = per_genre.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    )
    return out.orderBy(F.col("n_ratings").desc(), F.col("genre").asc())


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """Number of ratings per UTC calendar year of the rating time, ascending."""
    return (
        ratings.groupBy(rating_year("ts").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .orderBy("year")
    )


def _scalar_row(df: DataFrame):
    return df.collect()[0]


def rating_histogram(spark: SparkSession, ratings: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width bins from the lowest to the highest rating; the last bin holds the maximum.

    Bin ``i`` holds ``lo + i*w <= v < lo + (i+1)*w``.  Every bin is emitted,
    empty ones with 0; if all values are equal, bin 0 holds them all.  The
    bounds are two scalars; the counting is one pass with partial aggregation
    over the distinct values.
    """
    stats = _scalar_row(ratings.agg(F.min("rating").alias("lo"), F.max("rating").alias("hi")))
    lo, hi = stats["lo"], stats["hi"]
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select(
            "bin", F.lit(None).cast("double").alias("bin_lo"), F.lit(None).cast("double").alias("bin_hi"),
            F.lit(0).cast("bigint").alias("n_ratings"),
        ).orderBy("bin")
    width = (hi - lo) / bins
    v = F.col("rating")
    if width == 0:
        idx = F.lit(0)
    else:
        idx = sum((F.when(v >= F.lit(lo + i * width), 1).otherwise(0) for i in range(1, bins)), F.lit(0))
    counts = ratings.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = grid.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_hi"),
    )
    return (
        edges.join(counts, "bin", "left")
        .select("bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_ratings"))
        .orderBy("bin")
    )


def rating_density(spark: SparkSession, ratings: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the ratings on ``points`` evenly spaced values.

    Bandwidth is Scott's rule, ``h = stddev_samp * n^(-1/5)``.  The ratings are
    first reduced to (value, count) pairs; each pair is expanded over the grid
    of points with a generator (no join) and summed per point, so the work is
    ``distinct values x points`` however long the log is.
    """
    st = _scalar_row(ratings.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("rating").alias("s"),
        F.min("rating").alias("lo"), F.max("rating").alias("hi"),
    ))
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    grid = spark.range(points).select(F.col("id").cast("int").alias("k"))
    if not n:
        return grid.select("k", F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("density"))
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    xs = grid.select("k", (F.lit(lo) + F.col("k") * F.lit(step)).alias("x"))
    h = None if s is None else s * n ** (-0.2)
    if not h or math.isnan(h):
        return xs.select("k", "x", F.lit(None).cast("double").alias("density"))
    values = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("c"))
    expanded = values.select("rating", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    x = F.lit(lo) + F.col("k") * F.lit(step)
    z = (x - F.col("rating")) / F.lit(h)
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = expanded.groupBy("k").agg((F.sum(F.col("c") * phi) / F.lit(n * h)).alias("density"))
    return xs.join(dens, "k", "left").select("k", "x", "density").orderBy("k")


def first_users(ratings: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest distinct user ids."""
    return ratings.select(F.col("user_id").cast("int").alias("user_id")).where("user_id is not null").distinct().orderBy("user_id").limit(n)


def favorite_item(ratings: DataFrame) -> DataFrame:
    """Each user's highest-rated movie; the latest time wins a tie, then the smallest id.

    Written as ``max`` of a struct: a hash aggregate with partial aggregation,
    so a user with a huge history is reduced inside each task before the shuffle.
    """
    best = ratings.groupBy("user_id").agg(
        F.max(F.struct("rating", "ts", (-F.col("movie_id").cast("bigint")).alias("neg_id"))).alias("b")
    )
    return best.select(
        "user_id",
        (-F.col("b.neg_id")).cast("int").alias("movie_id"),
        F.col("b.rating").alias("rating"),
        F.col("b.ts").alias("ts"),
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _movie_genres_once(items: DataFrame) -> DataFrame:
    """(movie, genre) pairs of catalogue movies with genres, a repeated element once."""
    return items.where(F.col("genres").isNotNull()).select(
        "movie_id", F.explode(F.array_distinct(split_genres("genres"))).alias("genre")
    )


def user_genre_affinity(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Per (user, genre): how many of the user's ratings fall in the genre, and their mean.

    Ratings are first reduced to (user, movie) sums and counts.  These are brought
    together by user while each still has its movie's genres as one list.  Sums
    per genre taken earlier would fill the memory of the tasks that join the
    movies, and hardly shrink the data, as a task there sees few ratings of a user.
    """
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    genres = items.where(F.col("genres").isNotNull()).select("movie_id", F.array_distinct(split_genres("genres")).alias("genres"))
    by_user = per_pair.join(genres, "movie_id").select("user_id", "n", "s", "genres").repartition("user_id")
    return by_user.select("user_id", "n", "s", F.explode("genres").alias("genre")).groupBy("user_id", "genre").agg(
        F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    )


def genre_top_rated(ratings: DataFrame, items: DataFrame, min_ratings: int = 50, n: int = 10) -> DataFrame:
    """Per genre, the n best-rated catalogue movies with enough ratings."""
    stats = item_stats(ratings, min_ratings).join(_movie_genres_once(items), "movie_id")
    order = [rank_score("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()]
    return top_k_per_key(stats, ["genre"], order, n).select(
        "genre", "rank", "movie_id", "n_ratings", "avg_rating"
    )


def rating_conflicts(typed_ratings: DataFrame) -> DataFrame:
    """Repeated rating events: groups of (user, movie, time) with more than one row.

    ``n_distinct_ratings`` counts distinct non-null ratings, NaN as one value;
    min and max ignore NaN.
    """
    keyed = typed_ratings.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("ts").isNotNull()
    )
    r = F.col("rating")
    finite = F.when(~F.isnan(r), r)
    g = keyed.groupBy("user_id", "movie_id", "ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(r).alias("n_distinct_ratings"),
        F.min(finite).alias("min_rating"),
        F.max(finite).alias("max_rating"),
    )
    return g.where(F.col("n_rows") > 1).withColumn("conflict", F.col("n_distinct_ratings") > 1)


def release_year_stats(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Count and mean per film release year, taken from a final ``(YYYY)`` in the title."""
    years = items.select("movie_id", release_year("title").alias("release_year")).where(
        F.col("release_year").isNotNull()
    )
    per_movie = _movie_sums(ratings).join(years, "movie_id")
    return per_movie.groupBy("release_year").agg(
        F.countDistinct("movie_id").alias("n_movies"),
        F.sum("n").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )


def catalogue_gaps(ratings: DataFrame, titled: DataFrame) -> DataFrame:
    """Rated movie ids with no titled catalogue row, with rating and user counts."""
    missing = ratings.join(titled, "movie_id", "left_anti")
    return missing.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("user_id").alias("n_users")
    ).withColumn("label", placeholder_title("movie_id"))
