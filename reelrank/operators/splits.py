"""Train / validation / test splits of the loaded ratings.

The default split is a *hash* split: each row's bucket is derived from
``md5('seed:user:movie')``, so membership depends only on the row's content.
It is identical whatever the partitioning, the number of executors or a
re-run after a lost executor, keeps every repeat of a (user, movie) pair in one
split, and needs no shuffle at all.  The ``two_stage`` method reproduces the
training script's two seeded ``randomSplit`` calls, whose membership depends on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000


def check_ratios(train: float, val: float) -> None:
    if train < 0 or val < 0 or train + val >= 1:
        raise ValueError(f"need train + val < 1 and both non-negative, got train={train}, val={val}")


def split_bucket(seed: int = 42, user: str = "user_id", item: str = "movie_id") -> Column:
    """Bucket 0..9999: first 8 hex digits of ``md5('seed:user:item')`` read unsigned, modulo 10000."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(user).cast("string"), F.col(item).cast("string"))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(BUCKETS)).cast("int")


def split_label(bucket: Column, train: float = 0.8, val: float = 0.1) -> Column:
    train_cut = int(round(train * BUCKETS))
    val_cut = int(round((train + val) * BUCKETS))
    return F.when(bucket < train_cut, F.lit("train")).when(bucket < val_cut, F.lit("val")).otherwise(F.lit("test"))


def hash_split(df: DataFrame, train: float = 0.8, val: float = 0.1, seed: int = 42) -> DataFrame:
    """Add a ``split`` column (train / val / test) by the seeded hash bucket."""
    check_ratios(train, val)
    return df.withColumn("split", split_label(split_bucket(seed), train, val))


def two_stage_split(df: DataFrame, train: float = 0.8, val: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded ``randomSplit`` of the train share, then of the rest into validation and test."""
    check_ratios(train, val)
    tr, rest = df.randomSplit([train, 1.0 - train], seed)
    rel = val / (1.0 - train)
    va, te = rest.randomSplit([rel, 1.0 - rel], seed)
    return (
        tr.withColumn("split", F.lit("train"))
        .unionByName(va.withColumn("split", F.lit("val")))
        .unionByName(te.withColumn("split", F.lit("test")))
    )


def random_split(df: DataFrame, train: float = 0.8, val: float = 0.1, seed: int = 42) -> DataFrame:
    """One seeded draw for every row, so that repeats of a pair can land in different splits."""
    check_ratios(train, val)
    # One pass labels all rows; three filtered draws could disagree if a task is run again.
    return df.withColumn("draw", F.rand(seed)).withColumn(
        "split", F.when(F.col("draw") < train, "train").when(F.col("draw") < train + val, "val").otherwise("test")
    ).drop("draw")


def split_ratings(df: DataFrame, train: float = 0.8, val: float = 0.1, seed: int = 42, method: str = "hash") -> DataFrame:
    """Three-way split with a ``split`` column; ``method`` is ``hash`` (default), ``two_stage`` or ``random``."""
    if method == "hash":
        return hash_split(df, train, val, seed)
    if method == "two_stage":
        return two_stage_split(df, train, val, seed)
    if method == "random":
        return random_split(df, train, val, seed)
    raise ValueError(f"unknown split method {method!r}")


def split_counts(labelled: DataFrame) -> DataFrame:
    """Rows in total and per split, in one pass (a rollup over the label)."""
    counts = labelled.rollup("split").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(F.coalesce(F.col("split"), F.lit("total")).alias("split"), "n_rows")


def combine(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name; repeats stay."""
    return a.unionByName(b)
