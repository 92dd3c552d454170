"""Profiles of any period from stored monthly summaries.

A month's summary holds its counts and two sketches of who was active.  The
sketches of several months can be merged, so someone active in all of them
counts once, and no rating is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct counts have a standard error of 0.8%, and a sketch has 16 KB at most.
SKETCH_BITS = 14

_FIRST_SECOND, _LAST_SECOND = 0, 253402300799


def monthly_summaries(ratings: DataFrame) -> DataFrame:
    """One row for each calendar month (UTC) with ratings of the years 1970 to 9999: month, counts and sketches."""
    month = F.expr("trunc(date_add(DATE'1970-01-01', cast(ts div 86400 as int)), 'month')")
    timed = ratings.where(F.col("ts").between(_FIRST_SECOND, _LAST_SECOND)).select(month.alias("month"), "user_id", "movie_id", "rating")
    return timed.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("movie_id", SKETCH_BITS).alias("movies"),
    )


def profile_periods(summaries: DataFrame, lengths: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """The periods of so many months that end with each summarised month.

    Returns month, n_months, n_ratings, n_users, n_movies, min_rating and
    max_rating; the two distinct counts are estimates.
    """
    n_months = F.explode(F.array(*map(F.lit, lengths))).alias("n_months")
    ends = summaries.select(F.col("month").alias("end"))
    parts = summaries.select("*", n_months).withColumn("after", F.explode(F.sequence(F.lit(0), F.col("n_months") - 1)))
    # A month belongs to the periods that end with it or soon after.
    parts = parts.withColumn("end", F.add_months("month", F.col("after"))).join(ends, "end", "left_semi")
    distinct = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c))
    merged = parts.groupBy(F.col("end").alias("month"), "n_months").agg(
        F.sum("n_ratings").alias("n_ratings"), distinct("users").alias("n_users"), distinct("movies").alias("n_movies"),
        F.min("min_rating").alias("min_rating"), F.max("max_rating").alias("max_rating"),
    )
    return merged
