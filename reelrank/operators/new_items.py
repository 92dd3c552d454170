"""Vectors for movies that the factor model doesn't know, from known movies with similar text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.similarity import content_neighbors


def vectors_from_text(catalogue: DataFrame, items: DataFrame, *, width: int, n: int = 10) -> DataFrame:
    """A vector (id, features array<double>) for every catalogue movie without one that has a text neighbour.

    It is the mean of the vectors of the ``n`` known movies with the most
    similar text, weighted by their cosine.  Movies that share no telling word
    with a known one are left out.
    """
    known = items.select(F.col("id").alias("movie_id"))
    new, old = catalogue.join(known, "movie_id", "left_anti"), catalogue.join(known, "movie_id", "left_semi")
    near = content_neighbors(catalogue, n, query_items=new, candidates=old).withColumn("weight", F.round("score", 6)).where("weight > 0")
    near = near.join(items.select(F.col("id").alias("neighbor_id"), "features"), "neighbor_id")
    means = (F.sum(F.col("weight") * F.col("features")[k]) / F.sum("weight") for k in range(width))
    return near.groupBy(F.col("movie_id").alias("id")).agg(F.array(*means).alias("features"))
