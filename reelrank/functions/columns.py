"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A literal pipe, the separator of the genres field.
PIPE = r"\|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_year(ts: str | Column) -> Column:
    """UTC calendar year of an epoch-seconds column, independent of the session time zone."""
    days = F.floor(_col(ts) / F.lit(86400)).cast("int")
    return F.year(F.date_from_unix_date(days)).cast("int")


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding an epoch-seconds value, as a timestamp."""
    t = _col(ts)
    return F.timestamp_seconds(t - F.pmod(t, F.lit(3600)))


def item_document(title: str | Column, genres: str | Column) -> Column:
    """Title, a space, then the genres with each pipe turned into a space.

    A null genres field leaves the title alone (no trailing space).
    """
    g = F.regexp_replace(_col(genres), PIPE, " ")
    return F.when(_col(genres).isNull(), _col(title)).otherwise(F.concat(_col(title), F.lit(" "), g))


def split_genres(genres: str | Column) -> Column:
    """The genre names of a pipe-separated field, exactly as written (case and spaces kept)."""
    return F.split(_col(genres), PIPE, -1)


def release_year(title: str | Column) -> Column:
    """The four digits of a final ``(YYYY)`` of the title, white space behind it aside, else null."""
    y = F.regexp_extract(_col(title), r"\((\d{4})\)\s*$", 1)
    return F.when(y == "", F.lit(None)).otherwise(y.cast("int"))


def dot(a: str | Column, b: str | Column) -> Column:
    """Inner product of two equally long numeric arrays, in double."""
    prods = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def l2_norm(a: str | Column) -> Column:
    """Euclidean length of a numeric array, in double."""
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0).cast("double"), lambda acc, v: acc + v.cast("double") * v.cast("double")))


def cosine(a: str | Column, b: str | Column) -> Column:
    """Cosine of two arrays; 0.0 when either has zero length."""
    denom = l2_norm(a) * l2_norm(b)
    return F.when(denom == 0, F.lit(0.0)).otherwise(dot(a, b) / denom)


def all_finite(a: str | Column) -> Column:
    """True when no element of the array is NaN or infinite (nulls count as not finite)."""
    return F.forall(
        _col(a),
        lambda v: v.isNotNull() & ~F.isnan(v) & (v != F.lit(float("inf"))) & (v != F.lit(float("-inf"))),
    )


def rank_score(score: str | Column, digits: int = 6) -> Column:
    """Score rounded for ranking, so that summation-order noise does not reorder ties."""
    return F.round(_col(score), digits)


def placeholder_title(movie_id: str | Column) -> Column:
    """Label used for a movie id the catalogue does not know, e.g. ``movieId=7``."""
    return F.concat(F.lit("movieId="), _col(movie_id).cast("string"))


def explode_genres(items):
    """One row per (movie, genre) of a catalogue DataFrame; ``(no genres listed)`` is an ordinary value."""
    return items.where(F.col("genres").isNotNull()).select(
        "movie_id", F.explode(split_genres("genres")).alias("genre")
    )


def flatten_recommendations(nested, id_col: str = "user_id", item_col: str = "movie_id"):
    """Array-of-struct recommendations (as MLlib returns them) to rows ``(id, rank, item, score)``."""
    flat = nested.select(id_col, F.posexplode("recommendations").alias("pos", "rec"))
    return flat.select(
        id_col, (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"rec.{item_col}").cast("int").alias(item_col), F.col("rec.rating").alias("score"),
    )
