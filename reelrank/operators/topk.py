"""Top-k helpers.

A global leaderboard is ``orderBy(...).limit(k)`` kept adjacent, which Spark
plans as ``TakeOrderedAndProject``: each task keeps only its k best rows and
the driver merges at most ``k x tasks`` rows.  Rank numbers are attached after
the limit, so the single-partition window only ever sees k rows.

A per-key top-k filters ``row_number() <= k`` directly, which Spark plans with
``WindowGroupLimit`` on both sides of the shuffle, so a key with very many rows
is cut down to k rows per task before it is moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows of ``df`` under ``order``, numbered 1..k in ``rank_col``."""
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The k first rows of each key group under ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
