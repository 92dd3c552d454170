"""Named descriptive reports over a folder of tables.

Each function takes a session and the folder holding ``ratings.parquet``,
``movies.parquet`` and friends, and returns the report as a DataFrame.  The
SQL constant next to a report states the same result in DuckDB SQL over the
raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import rating_year
from reelrank.operators import analytics as A
from reelrank.operators import clean as C
from reelrank.operators.periods import monthly_summaries, profile_periods
from reelrank.plans.sql_common import CATALOGUE_CTE, CLEAN_RATINGS_CTE, LOADED_RATINGS_CTE
from reelrank.session import run_path
from reelrank.sources import read_movies, read_ratings, write_table

MIN_RATINGS = 50
LEADERBOARD_SIZE = 20


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.clean_ratings(read_ratings(spark, base_dir))


def _catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.catalogue(read_movies(spark, base_dir))


# --- profiles -------------------------------------------------------------

def profile_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, distinct users and movies, lowest and highest rating of the clean ratings."""
    return A.profile_ratings(_clean(spark, base_dir))


PROFILE_RATINGS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM clean
"""


def approx_profile_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ratings profile with sketch-based distinct counts, for logs too large for exact ones."""
    return A.approx_profile_ratings(_clean(spark, base_dir))


def profile_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct ids and rows missing a title or genres, over the raw catalogue."""
    return A.profile_items(read_movies(spark, base_dir))


PROFILE_MOVIES_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       count(*) FILTER (WHERE title IS NULL) AS n_null_title,
       count(*) FILTER (WHERE genres IS NULL) AS n_null_genres
FROM movies
"""


# --- per-movie statistics and leaderboards --------------------------------

def movie_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean rating per movie with at least 50 clean ratings, in the catalogue or not."""
    return A.item_stats(_clean(spark, base_dir), MIN_RATINGS)


MOVIE_STATS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM clean GROUP BY movie_id HAVING count(*) >= 50
"""


def popular_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies with at least 50 clean rating rows: the candidates for rating neighbours."""
    return A.popular_items(_clean(spark, base_dir), MIN_RATINGS)


POPULAR_MOVIES_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings FROM clean GROUP BY movie_id HAVING count(*) >= 50
"""


def top_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best-rated catalogue movies with at least 50 ratings."""
    return A.top_rated(_clean(spark, base_dir), _catalogue(spark, base_dir), MIN_RATINGS, LEADERBOARD_SIZE)


TOP_RATED_MOVIES_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {CATALOGUE_CTE},
stats AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM clean GROUP BY movie_id HAVING count(*) >= 50
)
SELECT CAST(row_number() OVER (ORDER BY round(avg_rating, 6) DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings, avg_rating
FROM stats JOIN catalogue USING (movie_id)
ORDER BY rank LIMIT 20
"""


def most_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 catalogue movies with the most clean ratings."""
    return A.most_rated(_clean(spark, base_dir), _catalogue(spark, base_dir), LEADERBOARD_SIZE)


MOST_RATED_MOVIES_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {CATALOGUE_CTE},
stats AS (SELECT movie_id, count(*) AS n_ratings FROM clean GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings
FROM stats JOIN catalogue USING (movie_id)
ORDER BY rank LIMIT 20
"""


def genre_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean rating per genre, a rating counting once per listed genre."""
    return A.genre_stats(_clean(spark, base_dir), _catalogue(spark, base_dir))


def genre_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often two genres are listed on the same rated movie, in movies and in ratings."""
    return A.genre_cooccurrence(_clean(spark, base_dir), _catalogue(spark, base_dir))


GENRE_COOCCURRENCE_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {CATALOGUE_CTE},
n AS (SELECT movie_id, count(*) AS n FROM clean GROUP BY movie_id),
g AS (
    SELECT DISTINCT m.movie_id, n.n, unnest(string_split(m.genres, '|')) AS genre
    FROM n JOIN catalogue m USING (movie_id) WHERE m.genres IS NOT NULL
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies, CAST(sum(a.n) AS BIGINT) AS n_ratings
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre GROUP BY ALL
"""


GENRE_STATS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {CATALOGUE_CTE},
g AS (
    SELECT c.rating, unnest(string_split(m.genres, '|')) AS genre
    FROM clean c JOIN catalogue m USING (movie_id) WHERE m.genres IS NOT NULL
)
SELECT genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM g GROUP BY genre ORDER BY n_ratings DESC, genre
"""


def genre_top_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre, the 10 best-rated catalogue movies with at least 50 ratings."""
    return A.genre_top_rated(_clean(spark, base_dir), _catalogue(spark, base_dir), MIN_RATINGS, 10)


GENRE_TOP_RATED_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {CATALOGUE_CTE},
stats AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM clean GROUP BY movie_id HAVING count(*) >= 50
),
mg AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
    FROM catalogue WHERE genres IS NOT NULL
),
ranked AS (
    SELECT genre, CAST(row_number() OVER (PARTITION BY genre
               ORDER BY round(avg_rating, 6) DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
           movie_id, n_ratings, avg_rating
    FROM stats JOIN mg USING (movie_id)
)
SELECT * FROM ranked WHERE rank <= 10
"""


def ratings_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean ratings per UTC calendar year of the rating time."""
    return A.ratings_by_year(_clean(spark, base_dir))


RATINGS_PER_YEAR_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT CAST(year(to_timestamp(ts) AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n_ratings
FROM clean GROUP BY 1 ORDER BY 1
"""


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins of the clean ratings between their lowest and highest value."""
    return A.rating_histogram(spark, _clean(spark, base_dir), 10)


RATING_HISTOGRAM_SQL = f"""
WITH {CLEAN_RATINGS_CTE},
b AS (SELECT min(rating) AS lo, max(rating) AS hi, (max(rating) - min(rating)) / 10 AS w FROM clean),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(10) t(i)),
binned AS (
    SELECT CASE WHEN b.w = 0 THEN 0 ELSE
        (SELECT count(*) FROM range(1, 10) e(i) WHERE c.rating >= b.lo + e.i * b.w) END AS bin
    FROM clean c, b
)
SELECT bins.bin, b.lo + bins.bin * b.w AS bin_lo, b.lo + (bins.bin + 1) * b.w AS bin_hi,
       (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS n_ratings
FROM bins, b ORDER BY bins.bin
"""


def rating_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of the clean ratings on 200 points (Scott's bandwidth)."""
    return A.rating_density(spark, _clean(spark, base_dir), 200)


RATING_DENSITY_SQL = f"""
WITH {CLEAN_RATINGS_CTE},
st AS (SELECT count(*) AS n, stddev_samp(rating) * pow(count(*), -0.2) AS h,
              min(rating) AS lo, max(rating) AS hi FROM clean),
pts AS (SELECT CAST(k AS INTEGER) AS k, st.lo + k * (st.hi - st.lo) / 199 AS x FROM range(200) t(k), st),
vals AS (SELECT rating, count(*) AS c FROM clean GROUP BY rating)
SELECT pts.k, pts.x,
       CASE WHEN st.h = 0 OR st.h IS NULL THEN NULL ELSE
         sum(vals.c * exp(-0.5 * ((pts.x - vals.rating) / st.h) ^ 2) / sqrt(2 * pi())) / (st.n * st.h) END AS density
FROM pts, vals, st
GROUP BY pts.k, pts.x, st.h, st.n ORDER BY pts.k
"""


def first_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five smallest user ids among the clean ratings (showcase users)."""
    # Which users occur does not depend on de-duplication, so skip that shuffle.
    return A.first_users(C.rated_rows(read_ratings(spark, base_dir)), 5)


FIRST_USERS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT DISTINCT user_id FROM clean ORDER BY user_id LIMIT 5
"""


def favorite_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's highest-rated movie, the most recent winning ties."""
    return A.favorite_item(_clean(spark, base_dir))


FAVORITE_MOVIE_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id, movie_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, ts DESC, movie_id) AS rn
    FROM clean
) WHERE rn = 1
"""


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: clean rating count, distinct movies, mean rating, first and last time."""
    return A.user_activity(_clean(spark, base_dir))


USER_ACTIVITY_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM clean GROUP BY user_id
"""


def user_genre_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and genre: how many of the user's clean ratings fall in it, and their mean."""
    return A.user_genre_affinity(_clean(spark, base_dir), _catalogue(spark, base_dir))


USER_GENRE_AFFINITY_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {CATALOGUE_CTE},
mg AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
    FROM catalogue WHERE genres IS NOT NULL
)
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM clean JOIN mg USING (movie_id) GROUP BY user_id, genre
"""


def release_year_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating count and mean per film release year, read from the title."""
    return A.release_year_stats(_clean(spark, base_dir), _catalogue(spark, base_dir))


RELEASE_YEAR_STATS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {CATALOGUE_CTE},
y AS (
    SELECT movie_id, CAST(regexp_extract(title, '\\((\\d{{4}})\\)\\s*$', 1) AS INTEGER) AS release_year
    FROM catalogue WHERE regexp_matches(trim(title), '\\(\\d{{4}}\\)$')
)
SELECT release_year, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM clean JOIN y USING (movie_id) GROUP BY release_year
"""


# --- data quality ---------------------------------------------------------

def rating_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated (user, movie, time) events, flagging those whose ratings disagree."""
    return A.rating_conflicts(C.cast_ratings(read_ratings(spark, base_dir)))


RATING_CONFLICTS_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, ts,
       count(*) AS n_rows,
       count(DISTINCT CASE WHEN isnan(rating) THEN 'nan' ELSE CAST(rating AS VARCHAR) END) AS n_distinct_ratings,
       min(rating) FILTER (WHERE NOT isnan(rating)) AS min_rating,
       max(rating) FILTER (WHERE NOT isnan(rating)) AS max_rating,
       count(DISTINCT CASE WHEN isnan(rating) THEN 'nan' ELSE CAST(rating AS VARCHAR) END) > 1 AS conflict
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, movie_id, ts HAVING count(*) > 1
"""


def catalogue_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated movie ids with no titled catalogue row, with counts and a placeholder label."""
    loaded = C.loaded_ratings(read_ratings(spark, base_dir))
    return A.catalogue_gaps(loaded, C.titled_ids(read_movies(spark, base_dir)))


CATALOGUE_GAPS_SQL = f"""
WITH {LOADED_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       concat('movieId=', CAST(movie_id AS VARCHAR)) AS label
FROM loaded
WHERE movie_id NOT IN (SELECT movie_id FROM movies WHERE title IS NOT NULL AND movie_id IS NOT NULL)
GROUP BY movie_id
"""


# --- cleaning rules as tables ---------------------------------------------

def clean_ratings_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploration rule: no missing values, one row per (user, movie, time), no range check."""
    return C.strict_ratings(read_ratings(spark, base_dir))


CLEAN_RATINGS_STRICT_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, max(rating) AS rating, ts
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
GROUP BY user_id, movie_id, ts
"""


def clean_movies_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploration rule for the catalogue: fully filled rows, one per movie id."""
    return C.strict_catalogue(read_movies(spark, base_dir))


CLEAN_MOVIES_STRICT_SQL = """
SELECT CAST(movie_id AS INTEGER) AS movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) AS rn
    FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
) WHERE rn = 1
"""


def movies_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned catalogue (titled rows, one per id) without writing it."""
    return _catalogue(spark, base_dir)


def clean_ratings_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean ratings used by the analytics reports."""
    return _clean(spark, base_dir).select(F.col("user_id"), "movie_id", "rating", "ts")


def user_rating_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and UTC calendar year of rating: clean rating count and mean, to see raters' drift over time."""
    clean = _clean(spark, base_dir)
    return clean.groupBy("user_id", rating_year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


USER_RATING_DRIFT_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id, CAST(year(to_timestamp(ts) AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n_ratings,
       avg(rating) AS avg_rating
FROM clean GROUP BY 1, 2
"""


def profile_rating_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and movies active in the month, quarter and year up to each month, from stored monthly summaries."""
    summaries = monthly_summaries(C.clean_ratings(read_ratings(spark, base_dir)))
    return profile_periods(write_table(summaries, run_path(spark, "monthly_summaries")))


# The distinct counts are exact here and estimates in the report.
PROFILE_RATING_PERIODS_SQL = f"""
WITH {CLEAN_RATINGS_CTE},
dated AS (SELECT *, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS m FROM clean WHERE ts BETWEEN 0 AND 253402300799)
SELECT e.m AS month, n_months, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM (SELECT DISTINCT m FROM dated) e, (VALUES (1), (3), (12)) p(n_months)
JOIN dated d ON d.m <= e.m AND d.m > e.m - to_months(n_months)
GROUP BY ALL
"""
