"""Exported factor tables: validation, health report, serving form, predictions and errors.

A factor table is ``(id, features array<float>)``.  A row is *valid* when its
id occurs once in its table and its vector is present, of the model width and
all finite.  Repeated ids are found with a hash aggregate (partial aggregation
collapses copies before the shuffle), never with a window over the id.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions import all_finite, dot

MODEL_WIDTH = 10

REASONS = ("repeated_id", "null_features", "wrong_width", "non_finite")


def model_width(*tables: DataFrame) -> int:
    """The most common length of non-empty vectors across the given factor tables."""
    sizes = None
    for t in tables:
        s = t.where(F.col("features").isNotNull() & (F.size("features") > 0)).select(F.size("features").alias("w"))
        sizes = s if sizes is None else sizes.unionByName(s)
    row = sizes.groupBy("w").count().orderBy(F.col("count").desc(), F.col("w").asc()).limit(1).collect()
    return int(row[0]["w"]) if row else MODEL_WIDTH


def table_width(table: DataFrame) -> int | None:
    """The most common length of a table's non-empty vectors (the smaller on ties), or None if it has none."""
    sizes = table.where(F.size("features") > 0).groupBy(F.size("features").alias("w")).count()
    row = sizes.orderBy(F.col("count").desc(), "w").first()
    return row["w"] if row else None


def with_defect(df: DataFrame, width: int = MODEL_WIDTH) -> DataFrame:
    """Tag every row with the first defect that applies, or null when it is valid."""
    ids = df.groupBy("id").agg(F.count(F.lit(1)).alias("n_id"))
    f = F.col("features")
    reason = (
        F.when(F.col("n_id") > 1, F.lit("repeated_id"))
        .when(f.isNull(), F.lit("null_features"))
        .when(F.size(f) != width, F.lit("wrong_width"))
        .when(~all_finite(f), F.lit("non_finite"))
    )
    return df.join(ids, "id").withColumn("reason", reason).drop("n_id")


def valid_factors(df: DataFrame, width: int = MODEL_WIDTH) -> DataFrame:
    """Usable rows only: ``(id int, features array<float>)``.

    An id occurring once keeps its only vector; ``any_value`` of a group of one
    is deterministic, and the aggregate never gathers a repeated id in one task.
    """
    once = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.any_value("features").alias("features")).where(
        F.col("n") == 1
    )
    f = F.col("features")
    good = once.where(f.isNotNull() & (F.size(f) == width) & all_finite(f))
    return good.select(F.col("id").cast("int").alias("id"), f.cast("array<float>").alias("features"))


def health_report(df: DataFrame, kind: str, width: int = MODEL_WIDTH) -> DataFrame:
    """Shape and defects of one factor table, as one row tagged ``kind``."""
    f = F.col("features")
    # Per-id partial counts first, then one global aggregate over them.
    per_id = df.groupBy("id").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(f.isNull()).alias("nulls"),
        F.min(F.when(f.isNotNull(), F.size(f))).alias("lo"),
        F.max(F.when(f.isNotNull(), F.size(f))).alias("hi"),
        F.count_if(f.isNotNull() & (F.size(f) != width)).alias("off"),
        F.count_if(F.exists(f, lambda x: F.isnan(x) | (F.abs(x) == float("inf")))).alias("nonfin"),
    )
    both = per_id.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_ids"),
        F.count_if(F.col("c") > 1).alias("n_repeated_ids"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("n_null"),
        F.min("lo").cast("int").alias("min_width"),
        F.max("hi").cast("int").alias("max_width"),
        F.coalesce(F.sum("off"), F.lit(0)).cast("bigint").alias("n_off_width"),
        F.coalesce(F.sum("nonfin"), F.lit(0)).cast("bigint").alias("n_non_finite"),
    )
    return both.select(
        F.lit(kind).alias("kind"), "n_rows", "n_ids", "n_repeated_ids", "n_null", "min_width", "max_width",
        "n_off_width", "n_non_finite",
    )


def predict(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Dot-product prediction for (user_id, movie_id) pairs; pairs lacking a vector drop out.

    Movies are joined first.  There are few of them, so the vectors that travel on
    to the users' join repeat and compress well, which users' vectors wouldn't.
    """
    u = users.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    i = items.select(F.col("id").alias("movie_id"), F.col("features").alias("if_"))
    joined = pairs.join(i, "movie_id").join(u, "user_id")
    return joined.withColumn("prediction", dot("uf", "if_")).drop("uf", "if_")


def scored_errors(pairs: DataFrame, users: DataFrame, items: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """RMSE, MAE and scored and dropped counts of predictions for rated pairs, in one pass.

    Pairs are left-joined to both factor tables so that one aggregate yields
    the error metrics and the number of rows that could not be scored.  Movies
    are joined first, as in :func:`predict`.
    """
    u = users.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    i = items.select(F.col("id").alias("movie_id"), F.col("features").alias("if_"))
    joined = pairs.join(i, "movie_id", "left").join(u, "user_id", "left")
    scored = F.col("uf").isNotNull() & F.col("if_").isNotNull()
    err = F.when(scored, dot("uf", "if_") - F.col("rating"))
    return errors_of(joined.withColumn("_err", err).withColumn("_scored", scored))


def compare_models(pairs: DataFrame, models: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Errors of several models on the rated pairs that all of them can score: one row with n_scored, and a struct (rmse, mae) for each model."""
    for name, (users, items) in models.items():
        pairs = predict(pairs, users, items).withColumn(name, F.col("prediction") - F.col("rating")).drop("prediction")
    errors = [F.struct(F.sqrt(F.avg(F.col(m) * F.col(m))).alias("rmse"), F.avg(F.abs(m)).alias("mae")).alias(m) for m in models]
    return pairs.agg(F.count(F.lit(1)).alias("n_scored"), *errors)


def errors_of(df: DataFrame, err_col: str = "_err", scored_col: str = "_scored") -> DataFrame:
    """Aggregate an error column into rmse, mae, n_scored, n_dropped."""
    e = F.col(err_col)
    return df.agg(
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.count_if(F.col(scored_col)).alias("n_scored"),
        F.count_if(~F.col(scored_col)).alias("n_dropped"),
    )


def serving_tables(users: DataFrame, items: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Split both tables into the published serving rows and the quarantine.

    Serving rows are ``(kind, id, features)``; quarantined rows keep their
    original columns plus ``kind`` and ``reason``.
    """
    tagged = with_defect(users, width).withColumn("kind", F.lit("user")).unionByName(
        with_defect(items, width).withColumn("kind", F.lit("item"))
    )
    good = tagged.where(F.col("reason").isNull()).select(
        "kind", F.col("id").cast("int").alias("id"), F.col("features").cast("array<float>").alias("features")
    )
    bad = tagged.where(F.col("reason").isNotNull()).select("kind", "id", "features", "reason")
    return good, bad


# Column names tried, in order, when a factor table's id or vector column is not given.
ID_COLUMN_NAMES = ("userId", "movieId", "id", "userid", "movieid", "uid", "mid")
VECTOR_COLUMN_NAMES = ("features", "factors", "vectors", "vector", "embedding", "embeddings")


def normalize_factors(df: DataFrame, id_col: str | None = None, vector_col: str | None = None) -> DataFrame:
    """Any factor-like table to ``(id bigint, features array<float>)``.

    The id column is the one named, else the first of ``ID_COLUMN_NAMES``
    present, else the first numeric column; the vector column likewise from
    ``VECTOR_COLUMN_NAMES``, else the first array or MLlib vector column.
    A table with neither is an error.  Vectors become 32-bit float arrays.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    numeric = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)

    def is_vector(t) -> bool:
        return isinstance(t, (T.ArrayType, VectorUDT))

    ic = id_col or next((c for c in ID_COLUMN_NAMES if c in fields), None)
    ic = ic or next((c for c, t in fields.items() if isinstance(t, numeric)), None)
    vc = vector_col or next((c for c in VECTOR_COLUMN_NAMES if c in fields), None)
    vc = vc or next((c for c, t in fields.items() if is_vector(t)), None)
    if ic is None or vc is None or ic not in fields or vc not in fields:
        raise ValueError(f"cannot find an id and a vector column among {list(fields)}")
    vec = F.col(vc)
    if isinstance(fields[vc], VectorUDT):
        vec = vector_to_array(vec, "float32")
    return df.select(F.col(ic).try_cast("bigint").alias("id"), vec.cast("array<float>").alias("features"))


def release_checks(users: DataFrame, items: DataFrame, movies: DataFrame) -> DataFrame:
    """Whether two exported factor tables may go live: one row per check (check_name, n_bad, passed).

    Every id needs one vector, all vectors of a table one length, both tables
    the same length, and the catalogue a title.
    """
    f = F.col("features")
    found, widths = [], []
    for kind, table in (("user", users), ("item", items)):
        width = table_width(table)
        per_id = table.groupBy("id").agg(
            ((F.count(F.lit(1)) > 1) | (F.count_if(f.isNull()) > 0)).alias("bad"),
            F.count_if(f.isNotNull() & (F.size(f) != F.lit(width or -1))).alias("off"),
        )
        n = per_id.agg(F.count_if("bad").alias("bad"), F.coalesce(F.sum("off"), F.lit(0)).alias("off")).first()
        found += [(f"{kind}_vectors", n["bad"]), (f"{kind}_width", n["off"])]
        widths.append(width)
    found.append(("same_width", int(None in widths or widths[0] != widths[1])))
    found.append(("catalogue", int(movies.where(F.col("title").isNotNull()).isEmpty())))
    rows = [(name, n_bad, n_bad == 0) for name, n_bad in found]
    return users.sparkSession.createDataFrame(rows, "check_name string, n_bad bigint, passed boolean")
