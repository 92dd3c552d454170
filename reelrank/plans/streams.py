"""Streaming jobs over a folder of tables: drain the stream, then return the resulting table.

Each job keeps its table and checkpoint in a folder of its own for each source,
below the session's work folder.  Calling it again resumes the stream: only new
files are read, and a stopped run is finished.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import factors as FX
from reelrank.session import work_dir
from reelrank.sources import read_item_factors, read_user_factors
from reelrank.streaming import jobs as S
from reelrank.plans.serving import VALID_FACTORS_CTES, topn_sql
from reelrank.plans.sql_common import LOADED_RATINGS_CTE


def _folders(spark: SparkSession, name: str, base_dir: str) -> tuple[str, str]:
    root = os.path.join(work_dir(spark), name, hashlib.sha256(base_dir.encode()).hexdigest()[:16])
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_ingest_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the ratings log into the cleaned ratings table, each distinct loaded row once."""
    out, ck = _folders(spark, "stream_ingest_ratings", base_dir)
    S.ingest_ratings(spark, S.exact_table_glob(base_dir, "ratings"), out, ck)
    return S.ingested(spark, out)


STREAM_INGEST_RATINGS_SQL = f"""
WITH {LOADED_RATINGS_CTE}
SELECT DISTINCT user_id, movie_id, rating, ts FROM loaded
"""


def stream_movie_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count and mean of distinct loaded ratings per movie."""
    out, ck = _folders(spark, "movie_rating_counts", base_dir)
    S.movie_stats_stream(spark, S.exact_table_glob(base_dir, "ratings"), out, ck)
    return S.current_movie_stats(spark, out)


STREAM_MOVIE_STATS_SQL = f"""
WITH {LOADED_RATINGS_CTE},
d AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM loaded)
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM d GROUP BY movie_id
"""


def stream_hourly_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct loaded ratings per UTC hour of event time, late rows included."""
    out, ck = _folders(spark, "hourly_rating_counts", base_dir)
    S.hourly_counts_stream(spark, S.exact_table_glob(base_dir, "ratings"), out, ck)
    return S.current_hourly_counts(spark, out)


STREAM_HOURLY_RATING_COUNTS_SQL = f"""
WITH {LOADED_RATINGS_CTE},
d AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM loaded WHERE ts IS NOT NULL)
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM d GROUP BY 1
"""


def stream_latest_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's current rating of each movie, upserted as re-ratings stream in."""
    out, ck = _folders(spark, "stream_latest_ratings", base_dir)
    S.latest_ratings_stream(spark, S.exact_table_glob(base_dir, "ratings"), out, ck)
    return S.current_latest_ratings(spark, out)


STREAM_LATEST_RATINGS_SQL = f"""
WITH {LOADED_RATINGS_CTE}
SELECT user_id, movie_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM loaded WHERE ts IS NOT NULL
) WHERE rn = 1
"""


def stream_top_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live leaderboard of the 20 best-rated movies with at least 50 distinct loaded ratings."""
    out, ck = _folders(spark, "top_rated_boards", base_dir)
    S.top_rated_stream(spark, S.exact_table_glob(base_dir, "ratings"), out, ck)
    return S.current_top_rated(spark, out)


STREAM_TOP_RATED_SQL = f"""
WITH {LOADED_RATINGS_CTE},
d AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM loaded),
s AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM d GROUP BY movie_id HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY round(avg_rating, 6) DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, n_ratings, avg_rating
FROM s ORDER BY rank LIMIT 20
"""


def stream_serve_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer streamed top-N requests from the exported factors, each request id once."""
    users_raw = read_user_factors(spark, base_dir)
    items_raw = read_item_factors(spark, base_dir)
    width = FX.model_width(users_raw, items_raw)
    users, items = FX.valid_factors(users_raw, width), FX.valid_factors(items_raw, width)
    out, ck = _folders(spark, "stream_serve_requests", base_dir)
    S.serve_requests_stream(spark, S.exact_table_glob(base_dir, "topn_requests"), users, items, width, out, ck)
    return S.served_answers(spark, out)


STREAM_SERVE_REQUESTS_SQL = f"""
WITH {VALID_FACTORS_CTES},
req AS (SELECT DISTINCT request_id, user_id, coalesce(top_n, 10) AS n FROM topn_requests),
{topn_sql("50", "WHERE u.id IN (SELECT user_id FROM req)")}
SELECT r.request_id, r.user_id, t.rank, t.movie_id, t.score
FROM req r JOIN top t ON t.user_id = r.user_id AND t.rank <= r.n
WHERE r.n BETWEEN 1 AND 50
"""
