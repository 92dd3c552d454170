"""Shared SQL fragments for the DuckDB statements kept beside each report.

Each report in ``plans`` has a DuckDB-dialect SQL statement stating what it
returns over the raw tables registered as views (``ratings``, ``movies``, ...).
The test suite runs both and compares them row for row.  These fragments are
the cleaning rules, written once.
"""

# Clean ratings: all four columns present, rating a number in [0.5, 5.0],
# one row per (user, movie, time) keeping the highest rating.
CLEAN_RATINGS_CTE = """
clean AS (
    SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id,
           max(rating) AS rating, ts
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
    GROUP BY user_id, movie_id, ts
)"""

# Loaded ratings: the loader's rule; null times and repeats stay.
LOADED_RATINGS_CTE = """
loaded AS (
    SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, rating, ts
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
      AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
)"""

# Catalogue: titled rows, one per id, smallest title then smallest genres (nulls last).
CATALOGUE_CTE = """
catalogue AS (
    SELECT CAST(movie_id AS INTEGER) AS movie_id, title, genres FROM (
        SELECT movie_id, title, genres,
               row_number() OVER (PARTITION BY movie_id ORDER BY title, genres NULLS LAST) AS rn
        FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL
    ) WHERE rn = 1
)"""

# Hash split bucket of a loaded row: md5 of 'seed:user:movie', first 8 hex digits, mod 10000.
SPLIT_BUCKET_SQL = (
    "CAST(CAST(concat('0x', substr(md5(concat_ws(':', '42', CAST(user_id AS VARCHAR), "
    "CAST(movie_id AS VARCHAR))), 1, 8)) AS UBIGINT) % 10000 AS INTEGER)"
)

# Valid factors: id once in its table, features present, 10 wide, all finite.
def valid_factors_cte(name: str, table: str) -> str:
    return f"""
{name} AS (
    SELECT CAST(id AS INTEGER) AS id, features FROM {table}
    WHERE id IN (SELECT id FROM {table} GROUP BY id HAVING count(*) = 1)
      AND features IS NOT NULL AND len(features) = 10
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
)"""
