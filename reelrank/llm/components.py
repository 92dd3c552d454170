"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.sinks import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b): every id that has one, with the lowest id it is connected to: id, component.

    Each round hangs the neighbours of every id on the lowest of them, first
    the higher neighbours, then the lower ones, until only stars are left.  The
    edges never grow in number and are written to the shared folder each round.
    """
    spark = edges.sparkSession
    ordered = lambda e: e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = write_table(ordered(edges), run_path(spark, "components"))
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
        higher = both.where("b > a").join(lowest, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        higher = write_table(ordered(higher), run_path(spark, "components"))
        lowest = higher.groupBy("a").agg(F.min("b").alias("m"))
        lower = higher.join(lowest.withColumnRenamed("a", "of"), F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = write_table(ordered(lower.union(lowest.select("a", "m"))), run_path(spark, "components"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
