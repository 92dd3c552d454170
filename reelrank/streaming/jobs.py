"""Structured Streaming versions of the incremental jobs.

Every job reads a Parquet table as a file stream with a declared schema,
checkpoints its progress and state in the shared work folder, and writes its
output idempotently, so a stopped or failed query resumes exactly where it
left off:

* exact repeats are dropped by a join with the rows stored so far, so a repeat
  is dropped however late it arrives, and memory doesn't grow with the log;
* tables of results are logs: each batch appends what it adds to the keys it
  touched, and readers merge these parts.  There is no watermark: rows that
  arrive days late still count in their own key, and event times far in the
  future (which the log does contain) discard nothing;
* sinks are ``foreachBatch`` writers that overwrite a folder named by the
  micro-batch id, so a batch replayed after a failure replaces its own earlier
  output instead of adding to it;
* a periodic compaction merges a log into a new base version.

The ``drain`` functions run with ``availableNow``: they process everything
present, stop, and can be started again later to continue.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import hour_start, rank_score
from reelrank.operators import clean as C
from reelrank.operators import recommend as RC
from reelrank.operators.topk import top_k
from reelrank.sources.tables import RATINGS_SCHEMA, REQUESTS_SCHEMA

log = logging.getLogger("reelrank")

RATING_COLS = ["user_id", "movie_id", "rating", "ts"]
ROWS_SCHEMA = "user_id int, movie_id int, rating double, ts bigint"
MOVIE_COUNTS_SCHEMA = "movie_id int, n_ratings bigint, total double"
HOUR_COUNTS_SCHEMA = "window_start timestamp, n_ratings bigint, total double"


def exact_table_glob(base_dir: str, name: str) -> str:
    """A path pattern matching exactly table ``name`` in ``base_dir``, whether a file or a folder.

    File streams need a pattern or a folder; bracketing the last letter of the
    name turns a single file into a pattern that matches only itself.
    """
    return os.path.join(base_dir, f"{name[:-1]}[{name[-1]}].parquet")


def ratings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw ratings as a stream, with the declared schema (no inference)."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _distinct(rows: DataFrame) -> DataFrame:
    """Each rating once.

    Few ratings are repeated, so equal ones are brought together before they are grouped.
    Grouping within each task first would fill its memory and save no rows.
    """
    return rows.repartition(*RATING_COLS).dropDuplicates(RATING_COLS)


def _store_new_rows(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store the distinct ratings of a batch that no earlier batch had, and return them."""
    spark, new = batch.sparkSession, _distinct(batch).alias("new")
    if batch_id:
        earlier = _read_batches(spark, path, ROWS_SCHEMA, before=batch_id).alias("old")
        # The time can be missing.
        new = new.join(earlier, reduce(and_, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in RATING_COLS)), "left_anti")
    folder = os.path.join(path, f"batch={batch_id:012d}")
    new.write.mode("overwrite").parquet(folder)
    return spark.read.schema(ROWS_SCHEMA).parquet(folder)


def _drain(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _read_batches(spark: SparkSession, out: str, schema: str, before: int | None = None) -> DataFrame:
    try:
        rows = spark.read.schema(schema + ", batch bigint").parquet(out)
        return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")
    except AnalysisException as error:
        if not _missing(error):
            raise
        return spark.createDataFrame([], schema)


def _read_latest_batch(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The output of the most recent micro-batch (for jobs that rewrite a small result per batch)."""
    try:
        df = spark.read.schema(schema + ", batch bigint").parquet(out)
    except AnalysisException as error:
        if not _missing(error):
            raise
        return spark.createDataFrame([], schema)
    last = df.agg(F.max("batch")).collect()[0][0]
    return df.where(F.col("batch") == last).drop("batch")


# --- logs of results ----------------------------------------------------------------
#
# Keyed results (per movie, per hour, per user and movie) are kept as a log: a
# micro-batch appends what its own rows say about each key, named by its batch
# id -- a cost proportional to the batch, not to the table.  ``merge`` makes one
# row per key of several such parts.  Every ``compact_every`` batches the parts
# are merged into a new base version.

def _append(part: DataFrame, batch_id: int, out: str, schema: str, merge: Callable[[DataFrame], DataFrame], compact_every: int) -> None:
    part.write.mode("overwrite").parquet(os.path.join(out, "deltas", f"batch={batch_id:012d}"))
    if batch_id % compact_every == compact_every - 1:
        base = read_log(part.sparkSession, out, schema, merge, upto=batch_id)
        base.write.mode("overwrite").parquet(os.path.join(out, "base", f"v={batch_id:012d}"))


def read_log(spark: SparkSession, out: str, schema: str, merge: Callable[[DataFrame], DataFrame], upto: int | None = None) -> DataFrame:
    """Current table of a log: the latest base and the parts after it, merged by key."""
    parts = []
    base_v = None
    try:
        bases = spark.read.schema(schema + ", v bigint").parquet(os.path.join(out, "base"))
        if upto is not None:
            bases = bases.where(F.col("v") < upto)
        base_v = bases.agg(F.max("v")).collect()[0][0]
        if base_v is not None:
            parts.append(bases.where(F.col("v") == base_v).drop("v"))
    except AnalysisException as error:
        if not _missing(error):
            raise
    try:
        deltas = spark.read.schema(schema + ", batch bigint").parquet(os.path.join(out, "deltas"))
        if base_v is not None:
            deltas = deltas.where(F.col("batch") > base_v)
        if upto is not None:
            deltas = deltas.where(F.col("batch") <= upto)
        parts.append(deltas.drop("batch"))
    except AnalysisException as error:
        if not _missing(error):
            raise
    if not parts:
        return spark.createDataFrame([], schema)
    return merge(reduce(DataFrame.unionByName, parts))


def _added_up(key: str) -> Callable[[DataFrame], DataFrame]:
    return lambda parts: parts.groupBy(key).agg(F.sum("n_ratings").alias("n_ratings"), F.sum("total").alias("total"))


def _with_mean(counts: DataFrame) -> DataFrame:
    return counts.withColumn("avg_rating", F.col("total") / F.col("n_ratings")).drop("total")


def _count_stream(spark: SparkSession, source: str, out: str, checkpoint: str, key: str, schema: str, compact_every: int, after=None) -> None:
    """Count and add up the distinct loaded ratings per ``key`` (movie_id or window_start) in a log at ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _store_new_rows(batch, batch_id, os.path.join(out, "rows")).withColumn("window_start", hour_start("ts"))
        part = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total"))
        _append(part, batch_id, out, schema, _added_up(key), compact_every)
        if after:
            after(read_log(batch.sparkSession, out, schema, _added_up(key), upto=batch_id), batch_id)

    _drain(C.loaded_ratings(ratings_stream(spark, source)).writeStream.foreachBatch(write), checkpoint)


# --- ingest -----------------------------------------------------------------

def ingest_ratings(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Append the loaded, de-duplicated ratings to ``out/data``; count rejected rows per batch in ``out/rejected``."""
    stream = ratings_stream(spark, source)
    tagged = C.cast_ratings(stream).withColumn(
        "accepted",
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & C.valid_rating("rating"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _store_new_rows(batch, batch_id, os.path.join(out, "data"))

    def count(batch: DataFrame, batch_id: int) -> None:
        rejected = batch.agg(F.count(F.lit(1)).alias("n_rejected"))
        rejected.write.mode("overwrite").json(os.path.join(out, "rejected", f"batch={batch_id:012d}"))

    # Two queries, as every rejected row counts but only distinct accepted ones are kept.
    accepted = tagged.where("accepted").drop("accepted")
    _drain(accepted.writeStream.foreachBatch(write), os.path.join(checkpoint, "accepted"))
    _drain(tagged.where("not accepted").writeStream.foreachBatch(count), os.path.join(checkpoint, "rejected"))


def ingested(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, os.path.join(out, "data"), ROWS_SCHEMA)


# --- running per-movie statistics -------------------------------------------

def movie_stats_stream(spark: SparkSession, source: str, out: str, checkpoint: str, compact_every: int = 20) -> None:
    """Keep per-movie count and mean of distinct loaded rows as a log of what each batch adds."""
    _count_stream(spark, source, out, checkpoint, "movie_id", MOVIE_COUNTS_SCHEMA, compact_every)


def current_movie_stats(spark: SparkSession, out: str) -> DataFrame:
    return _with_mean(read_log(spark, out, MOVIE_COUNTS_SCHEMA, _added_up("movie_id")))


# --- hourly counts --------------------------------------------------------------

def hourly_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str, compact_every: int = 20) -> None:
    """Count distinct loaded rows per UTC hour of event time; late rows count in their own hour."""
    _count_stream(spark, source, out, checkpoint, "window_start", HOUR_COUNTS_SCHEMA, compact_every)


def current_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    return _with_mean(read_log(spark, out, HOUR_COUNTS_SCHEMA, _added_up("window_start")))


# --- current rating per pair ---------------------------------------------------

def _latest(rows: DataFrame) -> DataFrame:
    """Each (user, movie)'s rating of the latest time; of several, the highest."""
    best = rows.groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "rating")).alias("b"))
    return best.select("user_id", "movie_id", F.col("b.rating").alias("rating"), F.col("b.ts").alias("ts"))


def latest_ratings_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, compact_every: int = 20
) -> None:
    """Upsert each (user, movie)'s current rating: the latest time, then the highest rating.

    A batch appends its own latest rating of each pair.  Readers take the latest
    of these, so a late row with an older time never replaces a newer one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _append(_latest(batch), batch_id, out, ROWS_SCHEMA, _latest, compact_every)

    rows = C.loaded_ratings(ratings_stream(spark, source)).where(F.col("ts").isNotNull())
    _drain(rows.writeStream.foreachBatch(write), checkpoint)


def current_latest_ratings(spark: SparkSession, out: str) -> DataFrame:
    """The current-ratings table, one row per (user, movie)."""
    return read_log(spark, out, ROWS_SCHEMA, _latest)


# --- live leaderboard ------------------------------------------------------------

def top_rated_stream(spark: SparkSession, source: str, out: str, checkpoint: str, min_ratings: int = 50, n: int = 20) -> None:
    """Refresh the leaderboard of the best-rated movies with enough distinct loaded rows after every batch."""

    def rank(counts: DataFrame, batch_id: int) -> None:
        cand = _with_mean(counts.where(F.col("n_ratings") >= min_ratings))
        board = top_k(cand, [rank_score("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()], n)
        board.select("rank", "movie_id", "n_ratings", "avg_rating").write.mode("overwrite").parquet(
            os.path.join(out, "boards", f"batch={batch_id:012d}")
        )

    _count_stream(spark, source, out, checkpoint, "movie_id", MOVIE_COUNTS_SCHEMA, 20, after=rank)


def current_top_rated(spark: SparkSession, out: str) -> DataFrame:
    return _read_latest_batch(spark, os.path.join(out, "boards"), "rank int, movie_id int, n_ratings bigint, avg_rating double")


# --- request serving --------------------------------------------------------------

def serve_requests_stream(
    spark: SparkSession, source: str, users: DataFrame, items: DataFrame, width: int, out: str, checkpoint: str
) -> None:
    """Answer top-N requests as they arrive, once per request id, from static factor tables."""
    reqs = spark.readStream.schema(REQUESTS_SCHEMA).parquet(source).dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:012d}"
        batch = batch.persist()
        try:
            RC.answer_requests(batch, users, items, width=width).write.mode("overwrite").parquet(
                os.path.join(out, "answers", name)
            )
            RC.unservable(batch, users).write.mode("overwrite").parquet(os.path.join(out, "unanswered", name))
        finally:
            batch.unpersist()

    _drain(reqs.writeStream.foreachBatch(write), checkpoint)


def served_answers(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(
        spark, os.path.join(out, "answers"), "request_id bigint, user_id bigint, rank int, movie_id int, score double"
    )
