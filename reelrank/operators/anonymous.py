"""New numbers for people in data that leaves the house."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir


def number_users(users: DataFrame, secret: str) -> DataFrame:
    """Number distinct users from 1 in an order that only the secret tells: (user_id, new_id).

    Users are put in order by a digest of secret and id.  Its first four digits
    part them into 65,536 even groups, which are numbered side by side.
    """
    ensure_checkpoint_dir(users.sparkSession)
    digest = F.md5(F.concat(F.lit(secret + ":"), F.col("user_id").cast("string")))
    keyed = users.select("user_id", digest.alias("digest")).withColumn("part", F.substring("digest", 1, 4)).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("digest"))
    return keyed.withColumn("place", place).join(starts, "part").select("user_id", (F.col("start") + F.col("place")).alias("new_id"))
