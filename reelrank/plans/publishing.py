"""Jobs that put the catalogue and the logs in order for others: merged duplicates and a dataset to share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import clean as C
from reelrank.operators.anonymous import number_users
from reelrank.operators.duplicates import move_ratings, same_movies
from reelrank.plans.sql_common import CATALOGUE_CTE, CLEAN_RATINGS_CTE
from reelrank.session import ensure_checkpoint_dir, run_path
from reelrank.sources import read_movies, read_ratings, read_tags, write_table
from reelrank.sources.csv_files import read_csv, write_csv

NO_GENRES = "(no genres listed)"


def merge_duplicate_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find movies listed under several ids with differently typed titles, and rewrite the ratings log to one id each."""
    raw = read_ratings(spark, base_dir)
    counts = C.clean_ratings(raw).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    root = run_path(spark, "merged_movies")
    merged = same_movies(C.catalogue(read_movies(spark, base_dir)), counts)
    merged = write_table(merged.select(*(F.col(c).cast("bigint") for c in merged.columns)), root + "/movies")
    write_table(move_ratings(raw, merged), root + "/ratings")
    return merged


MERGE_DUPLICATE_MOVIES_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {CATALOGUE_CTE},
keyed AS (
    SELECT movie_id, coalesce(n, 0) AS n, CASE WHEN regexp_matches(title, '\\([0-9]{{4}}\\)[\\s\\p{{Z}}]*\\z')
        THEN list_sort(regexp_extract_all(lower(title), '[\\p{{L}}\\p{{M}}\\p{{N}}]+')) ELSE ['#' || movie_id] END AS same
    FROM catalogue LEFT JOIN (SELECT movie_id, count(*) AS n FROM clean GROUP BY 1) USING (movie_id)
)
SELECT movie_id, first_value(movie_id) OVER (PARTITION BY same ORDER BY n DESC, movie_id) AS kept_id,
       n AS n_ratings, CAST(sum(n) OVER (PARTITION BY same) AS BIGINT) AS n_merged
FROM keyed
"""


def export_public_dataset(spark: SparkSession, base_dir: str, secret: str = "42", min_ratings: int = 20) -> DataFrame:
    """Write ratings, tags and movies as consistent CSV files without the users' own ids; return their rows as read back.

    Only users with at least ``min_ratings`` usable ratings are in it, and only
    movies that one of them rated or tagged.
    """
    ensure_checkpoint_dir(spark)
    movies = C.catalogue(read_movies(spark, base_dir)).fillna(NO_GENRES, ["genres"]).checkpoint()
    half_stars = C.loaded_ratings(read_ratings(spark, base_dir)).where((F.col("rating") * 2 % 1 == 0) & F.col("ts").isNotNull())
    last = half_stars.join(movies, "movie_id", "left_semi").groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "rating")).alias("last")).checkpoint()
    users = number_users(last.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_ratings), secret).checkpoint()
    ratings = last.join(users, "user_id").select(F.col("new_id").alias("user_id"), F.col("movie_id").cast("bigint"), "last.rating", "last.ts").checkpoint()
    written = read_tags(spark, base_dir).dropna().where(F.col("tag").rlike("[^ \t\r\n]")).distinct()
    tags = written.join(users, "user_id").join(movies, "movie_id", "left_semi").select(F.col("new_id").alias("user_id"), F.col("movie_id").cast("bigint"), "tag", "ts").checkpoint()
    used = ratings.select("movie_id").union(tags.select("movie_id")).distinct()
    listed = movies.select(F.col("movie_id").cast("bigint"), "title", "genres").join(used, "movie_id", "left_semi")

    root = run_path(spark, "public_dataset")
    files = {"ratings": (ratings, ["user_id", "movie_id"]), "tags": (tags, ["user_id", "movie_id", "ts", "tag"]), "movies": (listed, ["movie_id"])}
    for name, (table, order) in files.items():
        write_csv(table, f"{root}/{name}.csv", order)
    back = [read_csv(spark, f"{root}/{name}.csv", table.schema).withColumn("file", F.lit(name)) for name, (table, _) in files.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), back).select("file", "user_id", "movie_id", "rating", "tag", "title", "genres", "ts")


EXPORT_PUBLIC_DATASET_SQL = f"""
WITH {CATALOGUE_CTE},
latest AS (
    SELECT user_id, movie_id, rating, ts FROM ratings
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) AND movie_id IN (SELECT movie_id FROM catalogue)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
),
users AS (
    SELECT user_id, row_number() OVER (ORDER BY md5('42:' || user_id)) AS new_id
    FROM (SELECT user_id FROM latest GROUP BY user_id HAVING count(*) >= 20)
),
r AS (SELECT new_id, movie_id, rating, ts FROM latest JOIN users USING (user_id)),
t AS (
    SELECT new_id, movie_id, tag, ts FROM (SELECT DISTINCT user_id, movie_id, tag, ts FROM tags) JOIN users USING (user_id)
    WHERE ts IS NOT NULL AND regexp_matches(tag, '[^ \\t\\r\\n]') AND movie_id IN (SELECT movie_id FROM catalogue)
)
SELECT 'ratings' AS file, new_id AS user_id, movie_id, rating, NULL AS tag, NULL AS title, NULL AS genres, ts FROM r
UNION ALL SELECT 'tags', new_id, movie_id, NULL, tag, NULL, NULL, ts FROM t
UNION ALL SELECT 'movies', NULL, movie_id, NULL, NULL, title, coalesce(genres, '{NO_GENRES}'), NULL
FROM catalogue WHERE movie_id IN (SELECT movie_id FROM r UNION SELECT movie_id FROM t)
"""
