"""Mixing sources to target weights by weighted fair queueing.

The documents of each source queue in a shuffled order.  A document's virtual
finish time is the number of words its source has sent when it ends, divided
by the words the source is due.  Taking documents by finish time until the
total budget is spent serves all sources evenly: as the due amounts add up to
the budget, the cut lies at time 1.  A source that is due more than it has
queues again, up to a fixed number of passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.sinks import write_table
from .text import TextBlock, text_blocks


def content_key(docs: DataFrame) -> Column:
    """What tells rows without a doc_id apart: a hash of source and text; null for all others."""
    return F.when(docs["doc_id"].isNull(), F.xxhash64(docs["source"], docs["text"]))


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source, number of words and content key of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            block = TextBlock(part.column("text"))
            size = np.bincount(block.words.doc, minlength=block.rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("source"), pa.array(size), part.column("content_key")], ["doc_id", "source", "size", "content_key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "source", "text", content_key(docs).alias("content_key")).mapInArrow(run, f"doc_id {kind}, source string, size bigint, content_key bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """Words that each source is due: source, source_size, target.

    Sources in code point order, null last, get the weights in turn and divide
    ``share`` times all words by them.  No source is due more than ``passes``
    times its size; what it can't give goes to the others by their weights.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows see one row for each source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = total.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place - 1) % len(weights) + 1))
    limit = F.col("source_size") * passes
    by_need = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    budget = share * F.sum("source_size").over(Window.partitionBy())
    spent = F.coalesce(F.sum(limit).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # Words for each unit of weight if all sources before this one give their limit; the true level is the highest.
    level = weighted.withColumn("level", (budget - spent) / open_weight)
    level = level.withColumn("level", F.max("level").over(Window.partitionBy()))
    return level.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.col("level")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, passes: int = 2, seed: int = 11) -> DataFrame:
    """Every document with how often the mix takes it.

    Returns doc_id, size, source_size, target, taken (words taken, repeats
    counted), ``finish``, the virtual finish time of its first pass, and
    content_key, which stands in for a null doc_id.  Null
    and empty texts have size 0 and are never taken, and a source of such texts alone has no finish times; repeated rows queue one after another;
    an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    sizes = write_table(word_counts(docs), run_path(spark, "mix_sizes"))
    # As many slices for each source as a slice of the largest possible source has rows, about.
    slices = isqrt(sizes.count()) + 1
    order = F.xxhash64(F.lit(seed), "doc_id", "content_key")
    # The slice follows the order: its number is the order's leading part.
    queued = sizes.withColumn("order", order).withColumn("slice", F.floor((F.col("order") / 2.0**64 + 0.5) * slices))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = queued.groupBy("source", "slice").agg(F.sum("size").alias("n")).select("source", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    starts = starts.join(source_targets(sizes, weights, share, passes).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    starts = starts.withColumnsRenamed({"source": "of", "slice": "at"})
    inside = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "content_key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sent = queued.withColumn("sent", F.sum("size").over(inside))
    sent = sent.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    end = F.col("start") + F.col("sent")
    # A document is in if the better part of it ends in time, which keeps a source's sum nearest its target.
    times = sum((((end - F.col("size") / 2 + k * F.col("source_size")) <= F.col("target")).cast("long") for k in range(passes)), F.lit(0))
    return sent.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), F.try_divide(end, F.col("target")).alias("finish"), "content_key")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the taken documents, a repeat as a row of its own, in order of their finish times."""
    plan = mix_sources(docs, **settings).where("taken > 0").dropDuplicates(["doc_id", "content_key"])
    again = F.explode(F.sequence(F.lit(0), (F.col("taken") / F.col("size")).cast("int") - 1))
    plan = plan.select(F.col("doc_id").alias("of"), F.col("content_key").alias("of_content"), "source_size", "target", "finish", again.alias("repeat"))
    plan = plan.select("of", "of_content", "repeat", (F.col("finish") + F.try_divide(F.col("repeat") * F.col("source_size"), F.col("target"))).alias("finish"))
    taken = docs.join(plan, docs["doc_id"].eqNullSafe(plan["of"]) & content_key(docs).eqNullSafe(plan["of_content"])).select(*(docs[c] for c in docs.columns if c not in ("repeat", "finish")), "repeat", "finish")
    return taken.repartitionByRange("finish").sortWithinPartitions("finish")
