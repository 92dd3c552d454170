"""Bounded, repeatable samples of labelled rows for fitting the small models of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """All rows if there are at most ``bound``, else about that many, chosen by a hash of their key."""
    total = rows.count()
    if total <= bound:
        return rows
    grain = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(grain)) < int(grain * bound / total))


def bounded_sample_of_each(rows: DataFrame, group: str, key: str, bound: int) -> DataFrame:
    """The same for each value of ``group`` on its own, so that rare ones keep all their rows."""
    total = rows.groupBy(F.col(group).alias("of_group")).agg(F.count("*").alias("in_group"))
    grain = 1 << 30
    chosen = F.pmod(F.xxhash64(F.col(key)), F.lit(grain)) < grain * (bound / F.col("in_group"))
    return rows.join(total, F.col(group) == F.col("of_group")).where(chosen).drop("of_group", "in_group")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """Texts of a bounded sample of labelled documents outside the held-out quarter: text, label.

    The sampled ids are few by construction, so they are sent to the texts
    rather than the texts to them.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    ids = bounded_sample(known.groupBy("doc_id").agg(F.max(label).alias("label")), "doc_id", bound)
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")
