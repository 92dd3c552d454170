"""Removal of lines that many documents share, with Spark expressions only.

Lines are compared by a hash of their key: the line without outer white space,
in lower case.  The hashes are range-partitioned and sorted by document and
position, so each task streams over whole runs of equal lines and sees the
first occurrence of each.  A line so common that its run crosses a partition
border is summed up once more over the borders alone.  What comes out is one
small bitmap for each document that loses lines; texts are not moved until
somebody applies the bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.sinks import write_table

_WHITE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A to Z in lower case and other letters as they are."""
    bare = F.btrim(line, F.lit(_WHITE))
    # The plain function is much faster, and right for text without other letters.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def text_lines(text: Column) -> Column:
    """The pieces between line feeds; a null text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def common_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """For each document that loses lines, which ones it keeps: doc_id, copy, n_dropped, keep.

    A line whose key has ``min_chars`` characters or more and is found in
    ``min_docs`` documents or more stays only in the document with the largest
    doc_id, there as often as it stands.  ``keep`` is a sparse bitmap: it maps
    n to the bits of lines 64 n to 64 n + 63, and lines of missing entries all
    stay.  ``copy`` is a hash of the text, which tells rows of one doc_id apart.

    Rows with the same doc_id, or without one, count as one document; no
    doc_id ranks lowest.  Null and empty texts lose nothing, an empty table
    gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    lines = docs.select("doc_id", F.hash("text").alias("copy"), F.posexplode(text_lines(F.col("text"))).alias("line", "value"))
    lines = lines.where(F.char_length("value") >= min_chars).withColumn("value", line_key(F.col("value")))
    lines = lines.where(F.char_length("value") >= min_chars).select(F.xxhash64("value").alias("key"), "doc_id", "copy", "line")
    lines = write_table(lines, run_path(spark, "line_keys"))

    ranged = lines.repartitionByRange("key", F.desc("doc_id")).withColumn("part", F.spark_partition_id())
    ranged = write_table(ranged, run_path(spark, "line_ranges"))
    run = Window.partitionBy("part", "key")
    streamed = ranged.withColumn("place", F.dense_rank().over(run.orderBy(F.desc("doc_id"))))
    streamed = streamed.withColumn("n_docs", F.max("place").over(run))

    # At most two keys for each partition can go on in another one.
    borders = ranged.groupBy("part").agg(F.array(F.min("key"), F.max("key")).alias("keys")).select("part", F.explode(F.array_distinct("keys")).alias("key"))
    crossing = borders.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    crossing = ranged.join(F.broadcast(crossing), "key").groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
    crossing = crossing.groupBy("key").agg(F.count("one").alias("all_docs"), F.max("doc_id").alias("last_doc"))

    judged = streamed.join(F.broadcast(crossing), "key", "left")
    first = F.when(F.col("all_docs").isNull(), F.col("place") == 1).otherwise(F.col("doc_id").eqNullSafe(F.col("last_doc")))
    dropped = judged.where((F.coalesce("all_docs", "n_docs") >= min_docs) & ~first)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line") % 64)
    words = dropped.groupBy("doc_id", "copy", F.floor(F.col("line") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    keep = F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("bits"))))
    return words.groupBy("doc_id", "copy").agg(F.sum(F.bit_count("bits")).alias("n_dropped"), keep.alias("keep"))


def drop_common_lines(docs: DataFrame, **settings) -> DataFrame:
    """The documents without the lines that :func:`common_lines` drops, with ``n_lines`` before and ``n_dropped``.

    All columns of ``docs`` stay, but for any of these two names.  A null text becomes an empty one.
    """
    maps = common_lines(docs, **settings).withColumnsRenamed({"doc_id": "of", "copy": "of_copy", "n_dropped": "gone"})
    same = docs["doc_id"].eqNullSafe(maps["of"]) & (F.hash(docs["text"]) == maps["of_copy"])
    lines = text_lines(docs["text"])
    bits = lambda i: F.coalesce(F.element_at(maps["keep"], F.floor(i / 64).cast("int")), F.lit(-1).cast("long"))
    kept = F.array_join(F.filter(lines, lambda line, i: F.getbit(bits(i), i % 64) == 1), "\n")
    text = F.when(maps["keep"].isNull(), F.coalesce(docs["text"], F.lit(""))).otherwise(kept)
    others = [text.alias("text") if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return docs.join(maps, same, "left").select(*others, F.size(lines).cast("long").alias("n_lines"), F.coalesce(maps["gone"], F.lit(0)).cast("long").alias("n_dropped"))
