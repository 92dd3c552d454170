"""Vectors for users that a factor model doesn't know, from its item vectors and without retraining.

With the item vectors fixed, each user's vector is a small non-negative least
squares problem of its own.  Everything it needs from the ratings are sums of
products.  These are several times as wide as a rating with its item vector, and
most users have few ratings.  So the ratings are brought together by user first
and added up there.  What remains per user has a fixed size and is solved for a
whole Arrow batch of users at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Solutions are this close to the least possible loss, as a share of it.
LOSS_GAP = 1e-9


def solve_nonnegative(h: np.ndarray, b: np.ndarray, c: np.ndarray, convexity: np.ndarray) -> np.ndarray:
    """For every row the x >= 0 with the least x'hx - 2b'x + c.

    An active-set search: the entry that promises most is freed, the free
    entries are solved for, and those that would turn negative on the way are
    held at 0 again.  ``convexity`` is a lower bound, above 0, for the
    eigenvalues of each h.  It turns the slope left at x into a bound on what x
    loses against the best vector, which tells when a row is done.
    """
    n, width = b.shape
    x, free, todo = np.zeros((n, width)), np.zeros((n, width), bool), np.arange(n)
    for _ in range(50 * width):
        slope = b[todo] - np.einsum("njk,nk->nj", h[todo], x[todo])
        gain = np.where(free[todo], 0, slope)
        value = c[todo] - np.einsum("nj,nj->n", slope + b[todo], x[todo])
        left = np.where(x[todo] > 0, slope, np.maximum(slope, 0))
        lost = (left**2).sum(1) / convexity[todo]
        open_ = lost > LOSS_GAP * np.maximum(value, 0) + 1e-12 * c[todo]
        todo, gain = todo[open_], gain[open_]
        if not len(todo):
            return x
        free[todo, gain.argmax(1)] |= gain.max(1) > 0
        turning = todo
        while len(turning):
            own = free[turning]
            both = own[:, :, None] & own[:, None, :]
            z = np.linalg.solve(np.where(both, h[turning], np.eye(width)), np.where(own, b[turning], 0)[..., None])[..., 0]
            now = x[turning]
            below = own & (z <= 0)
            # How far each row can go towards its solution before an entry reaches 0.
            share = np.where(below, now / np.where(below, np.maximum(now - z, 1e-300), 1), 1).min(1)
            now = now + share[:, None] * (z - now)
            own &= ~(below & (now <= 1e-12 * np.abs(z).max(1, keepdims=True)))
            x[turning], free[turning] = np.where(own, np.maximum(now, 0), 0), own
            turning = turning[below.any(1)]
    raise ArithmeticError("the least squares solutions don't converge")


def fold_in(ratings: DataFrame, items: DataFrame, *, width: int, reg: float = 0.1) -> DataFrame:
    """One non-negative vector for every user with a rating of a known item: user_id, features, n_ratings, loss.

    ``ratings`` has (user_id, movie_id, rating) and ``items`` (id, features)
    with vectors of length ``width``, one for each id.  A user's vector x has
    the least loss, the sum of (rating - x·q)² over the user's ratings plus
    ``reg`` times their number times x·x, where q is the vector of the rated item.
    """
    pairs = [(j, k) for j in range(width) for k in range(j, width)]
    q = F.transform("features", lambda v: v.cast("double")).alias("q")
    rated = ratings.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")).join(items.select(F.col("id").alias("movie_id"), "features"), "movie_id")
    rated = rated.select("user_id", "rating", "features").repartition("user_id").select("user_id", "rating", q)
    sums = [F.sum(F.col("q")[j] * F.col("q")[k]) for j, k in pairs] + [F.sum(F.col("q")[j] * F.col("rating")) for j in range(width)]
    squares = F.sum(F.col("rating") * F.col("rating"))
    equations = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), squares.alias("c"), *(s.alias(f"s{k}") for k, s in enumerate(sums)))
    rows, columns = np.array(pairs).T
    n_sums = len(sums)

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, c = batch.column("n").to_numpy(), batch.column("c").to_numpy()
            s = np.column_stack([batch.column(f"s{k}").to_numpy() for k in range(n_sums)]).reshape(len(n), -1)
            h = np.zeros((len(n), width, width))
            h[:, rows, columns] = h[:, columns, rows] = s[:, : len(pairs)]
            h[:, range(width), range(width)] += (reg * n)[:, None]
            b = s[:, len(pairs) :]
            x = solve_nonnegative(h, b, c, reg * n)
            loss = np.einsum("nj,nj->n", np.einsum("njk,nk->nj", h, x) - 2 * b, x) + c
            features = pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * width, pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), features, pa.array(n), pa.array(loss)], ["user_id", "features", "n_ratings", "loss"])

    kind = ratings.schema["user_id"].dataType.simpleString()
    return equations.mapInArrow(solve, f"user_id {kind}, features array<double>, n_ratings bigint, loss double")
