"""Approximate operators for very large inputs: sketches and shared candidate lists.

* ``heavy_hitters``: the most frequent values from Spark's frequent-items sketch.
* ``approx_dot_topn``: users with similar tastes share a list of candidate
  items, and every user is scored exactly against the list of their group.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import l2_norm, rank_score
from reelrank.operators.blocked import dot_topn, score_tiles, spread_tiles
from reelrank.operators.topk import top_k, top_k_per_key
from reelrank.session import ensure_checkpoint_dir

# --- frequent items -----------------------------------------------------------------


def heavy_hitters(df: DataFrame, key: str, n: int, tracked: int = 10_000) -> DataFrame:
    """Approximate ``n`` most frequent values of ``key``: ``(rank, key, est_count)``.

    Each task keeps a sketch of at most ``tracked`` counters.  Estimates never
    undercount and overcount by at most ``3.5 / tracked`` of all rows; values
    rarer than that may be missing.
    """
    found = df.agg(F.expr(f"approx_top_k(`{key}`, {2 * n}, {tracked})").alias("top")).select(F.inline("top"))
    named = found.select(F.col("item").alias(key), F.col("count").cast("bigint").alias("est_count"))
    return top_k(named, [F.col("est_count").desc(), F.col(key).asc()], n).select("rank", key, "est_count")


# --- dot-product top-N from shared candidate lists ---------------------------------------


def approx_dot_topn(
    users: DataFrame, items: DataFrame, n: int, *, width: int, groups: int = 64, candidates: int = 200,
    tile_users: int = 4096, fit_rows: int = 20_000, seed: int = 42,
) -> DataFrame:
    """Approximate top-``n`` items per user by dot product; scores are exact.

    The order of a user's items depends only on the direction of their vector.
    K-means, fitted on about ``fit_rows`` users, puts users of similar direction
    into ``groups``.  The mean direction of each group gets its ``candidates``
    best items, and every user is scored against those of their group.  So
    only the groups are scored against all items.  Returns ``(user, rank, item, score)``.
    """
    spark = users.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = users.select(F.col("id").cast("long").alias("id"), F.col("features").cast("array<double>").alias("vec"))
    norm = l2_norm("vec")
    unit = F.when(norm > 0, F.transform("vec", lambda x: x / norm)).otherwise(F.col("vec"))
    vectors = vectors.withColumn("unit", array_to_vector(unit)).checkpoint()
    n_users = vectors.count()
    if n_users == 0 or items.isEmpty():
        return spark.createDataFrame([], "user long, rank int, item long, score double")
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(n_users)) < fit_rows)
    model = KMeans(k=groups, seed=seed, featuresCol="unit", predictionCol="ub", maxIter=10).fit(sample)
    centers = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(model.clusterCenters())], "id long, features array<double>")
    lists = dot_topn(centers, items, candidates, width=width).select(F.col("user").cast("int").alias("ub"), F.col("item").alias("id"))
    lists = lists.join(items.select(F.col("id").cast("long").alias("id"), F.col("features").cast("array<double>").alias("vec")), "id")

    grouped = model.transform(vectors).select("ub", "id", "vec").checkpoint()
    # A group is cut into slices of users, each with a copy of the group's candidates.
    slices = grouped.groupBy("ub").agg(F.ceil(F.count(F.lit(1)) / tile_users).cast("int").alias("slices"))
    askers = grouped.join(slices, "ub").select("ub", F.pmod(F.xxhash64("id"), "slices").cast("int").alias("ib"), F.lit(0).alias("side"), "id", "vec")
    offers = lists.join(slices, "ub").select("ub", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("ib"), F.lit(1).alias("side"), "id", "vec")
    tiles = askers.unionByName(offers).withColumn("item", F.lit(None).cast("long"))
    scored = score_tiles(spread_tiles(tiles, ["ub", "ib"], groups + n_users // tile_users), n, width)
    ranked = top_k_per_key(scored, ["user"], [rank_score("score").desc(), F.col("item").asc()], n)
    return ranked.select("user", "rank", "item", "score")
