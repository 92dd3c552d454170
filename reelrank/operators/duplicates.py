"""Catalogue entries that are the same movie under differently typed titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A release year in brackets at the end, white space aside.
ENDS_IN_YEAR = r"\([0-9]{4}\)[\s\p{Z}]*\z"
WORD = r"[\p{L}\p{M}\p{N}]+"


def title_words(title: Column) -> Column:
    """What equal movies have in common: the title's words in lower case, sorted, repeats included; null without a year."""
    words = F.regexp_extract_all(F.lower(title), F.lit(WORD), F.lit(0))
    return F.when(title.rlike(ENDS_IN_YEAR), F.array_join(F.array_sort(words), " "))


def same_movies(catalogue: DataFrame, counts: DataFrame) -> DataFrame:
    """The id that stands for each catalogue id: (movie_id, kept_id, n_ratings, n_merged).

    ``counts`` has the number of ratings ``n`` of rated movies.  Among the ids
    of one movie the most-rated is kept, the smallest if several are; n_merged
    adds up the ratings of them all.  A title without a year stays alone.
    """
    # No word holds a '#', so an id of its own never meets a title.
    same = F.coalesce(title_words(F.col("title")), F.concat(F.lit("#"), F.col("movie_id")))
    rated = catalogue.select("movie_id", same.alias("same")).join(counts, "movie_id", "left").select("movie_id", "same", F.coalesce("n", F.lit(0)).alias("n"))
    kept = rated.groupBy("same").agg(F.max(F.struct("n", (-F.col("movie_id")).alias("id"))).alias("best"), F.sum("n").alias("n_merged"))
    return rated.join(kept, "same").select("movie_id", (-F.col("best.id")).alias("kept_id"), F.col("n").alias("n_ratings"), "n_merged")


def move_ratings(ratings: DataFrame, merged: DataFrame) -> DataFrame:
    """The ratings log with every id of :func:`same_movies` replaced by the one that is kept; all else stays as it is."""
    moved = merged.where("movie_id <> kept_id").select("movie_id", "kept_id")
    return ratings.join(moved, "movie_id", "left").withColumn("movie_id", F.coalesce("kept_id", "movie_id")).select(ratings.columns)
