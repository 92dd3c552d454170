"""Blocked kernels for all-pairs scoring: sparse cosine neighbours and dense dot-product top-N.

Both problems score every query row against every candidate row, so they are
split into *tiles*: rows are hashed into blocks, and tile ``(q, c)`` pairs
query block ``q`` with candidate block ``c``.  Each input row is sent to the
tiles of its block with an equi-join key built by ``explode`` (there is no
cartesian product in the plan), each tile is scored by one Arrow-batched pandas
call with NumPy, and only each query row's best ``k`` candidates of the tile
leave the task.  A window with ``row_number() <= k`` (planned as
``WindowGroupLimit``) then merges the per-tile lists.

Every row is copied once for each block of the other side, so blocks are large.
Memory per tile is bounded by the block size, never by the size of one group:

* a tile's scores are worked out for a few query rows at a time;
* the sparse kernel multiplies a tile's entries column by column, so its work
  is the sum over shared columns of ``(query entries) x (candidate entries)``
  and no pair list is ever materialised outside the tile;
* a row with a very large number of entries (a film holding a third of all
  ratings) would make every tile of its block large, so the columns of the
  tiles touching an over-budget block are also hashed into slices; those tiles
  emit partial dot products, which are summed per pair with a
  partially-aggregated group-by before the cosine and the top-k, while all
  other tiles still rank in place.

Zero-score candidates are exact too: scores are non-negative, so a query's
zero-score neighbours are the smallest ids among candidates it shares nothing
with, and these always lie among the ``k + 1`` smallest ids overall.  Those ids
(a list of at most ``k + 1`` values, collected once) are added to every query
at score 0 before ranking.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions import rank_score
from reelrank.operators.topk import top_k_per_key
from reelrank.session import ensure_checkpoint_dir

# Upper bound on (query entry, candidate entry) products handled at once inside a tile.
_PAIR_CHUNK = 4_000_000
# Scores of a tile worked out at once, so that they stay in the processor's cache.
_DOT_CHUNK = 1_000_000
# Upper bound on scores held at once inside a tile of the sparse search.
_SCORE_CHUNK = 8_000_000
# Upper bound on entries of one block within one column slice.
_CELL_BUDGET = 2_000_000

_PAIR_SCHEMA = T.StructType([
    T.StructField("q", T.LongType()),
    T.StructField("c", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def _round_half_up(x: np.ndarray, digits: int = 6) -> np.ndarray:
    s = 10.0 ** digits
    return np.sign(x) * np.floor(np.abs(x) * s + 0.5)


def _best_of_all(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_best_pairs` by ranking whole rows."""
    nq, nc = scores.shape
    kk = min(k, nc)
    id_rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable").astype(np.float64)
    # Rounded scores are integers below 2**53 / nc in magnitude, so this composite is exact.
    composite = -_round_half_up(scores) * float(nc) + id_rank[None, :]
    if kk < nc:
        part = np.argpartition(composite, kk - 1, axis=1)[:, :kk]
    else:
        part = np.tile(np.arange(nc), (nq, 1))
    order = np.argsort(np.take_along_axis(composite, part, axis=1), axis=1, kind="stable")
    return np.repeat(np.arange(nq), kk), np.take_along_axis(part, order, axis=1).reshape(-1)


def _best_pairs(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column indices of the best ``k`` entries of every row (rounded score desc, id asc).

    Entries of minus infinity are left out.  Columns are dealt into groups, and
    a row's k-th best group maximum is a lower bound for its k-th best entry.  So
    only the few entries above the bound need ranking; rows with many ties there
    are ranked whole.
    """
    nq, nc = scores.shape
    n_groups = 16 * k
    size = nc // n_groups
    if nq == 0 or nc == 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    if size < 2:
        row, col = _best_of_all(scores, ids, k)
    else:
        tops = scores[:, : size * n_groups].reshape(nq, size, n_groups).max(axis=1)
        bar = np.partition(tops, n_groups - k, axis=1)[:, n_groups - k]
        # Entries that are less than a millionth below the bound can rank as equal.
        near = scores >= (bar - 2e-6 - 1e-12 * np.abs(np.where(np.isfinite(bar), bar, 0.0)))[:, None]
        tied = np.flatnonzero(np.count_nonzero(near, axis=1) > n_groups)
        near[tied] = False
        row, col = np.nonzero(near)
        order = np.lexsort((ids[col], -_round_half_up(scores[row, col]), row))
        row, col = row[order], col[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, col = row[first], col[first]
        if len(tied):
            more, more_col = _best_of_all(scores[tied], ids, k)
            row, col = np.concatenate([row, tied[more]]), np.concatenate([col, more_col])
    found = scores[row, col] > -np.inf
    return row[found], col[found]


def _sorted_by(key: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(key, kind="stable")
    return [x[order] for x in (key, *others)]


def _sparse_products(q_row, q_col, q_val, c_row, c_col, c_val, nq, nc):
    """Dense ``nq x nc`` matrix of dot products of two sparse row sets (column codes shared), the second one sorted by column."""
    out = np.zeros(nq * nc, dtype=np.float64)
    if len(q_row) == 0 or len(c_row) == 0:
        return out.reshape(nq, nc)
    start = np.searchsorted(c_col, q_col, side="left")
    stop = np.searchsorted(c_col, q_col, side="right")
    counts = stop - start
    keep = counts > 0
    q_row, q_val, start, counts = q_row[keep], q_val[keep], start[keep], counts[keep]
    if len(q_row) == 0:
        return out.reshape(nq, nc)
    cum = np.cumsum(counts)
    lo = 0
    while lo < len(counts):
        base = cum[lo - 1] if lo > 0 else 0
        hi = int(np.searchsorted(cum, base + _PAIR_CHUNK, side="right"))
        hi = max(hi, lo + 1)
        cnt = counts[lo:hi]
        total = int(cnt.sum())
        rep_q = np.repeat(q_row[lo:hi], cnt)
        rep_v = np.repeat(q_val[lo:hi], cnt)
        offs = np.repeat(start[lo:hi] - (np.cumsum(cnt) - cnt), cnt) + np.arange(total)
        flat = rep_q * nc + c_row[offs]
        out += np.bincount(flat, weights=rep_v * c_val[offs], minlength=nq * nc)
        lo = hi
    return out.reshape(nq, nc)


def _empty_pairs() -> pd.DataFrame:
    return pd.DataFrame({"q": [], "c": [], "score": []}).astype({"q": "int64", "c": "int64", "score": "float64"})


_PART_SCHEMA = T.StructType(_PAIR_SCHEMA.fields + [T.StructField("part", T.BooleanType())])


def _cosine_tile_fn(k: int, symmetric: bool = False):
    """pandas kernel for one tile of the sparse cosine search.

    Side 0 rows are the tile's query block, side 1 rows its candidate block.
    A tile whose columns are sliced (``ns`` > 1) holds only part of each row,
    so it emits partial dot products (``part`` true) instead of cosines.
    In a ``symmetric`` search a tile ``(I, J)`` with ``I < J`` also answers
    block J's queries against block I (the transposed products), and the
    diagonal tile ``(I, I)`` carries its rows once, as side 0.
    """

    def pick(cos, dots, q_ids, c_ids):
        valid = (dots > 0) & (q_ids[:, None] != c_ids[None, :])
        qi, ci = _best_pairs(np.where(valid, cos, -np.inf), c_ids, k)
        return pd.DataFrame({"q": q_ids[qi], "c": c_ids[ci], "score": cos[qi, ci]})

    def nonzero(dots, q_ids, c_ids):
        qi, ci = np.nonzero((dots != 0) & (q_ids[:, None] != c_ids[None, :]))
        return pd.DataFrame({"q": q_ids[qi], "c": c_ids[ci], "score": dots[qi, ci]})

    def first(pairs):
        pairs = pd.concat(pairs, ignore_index=True)
        order = np.lexsort((pairs["c"], -_round_half_up(pairs["score"].to_numpy()), pairs["q"]))
        pairs = pairs.iloc[order]
        return pairs[pairs.groupby("q").cumcount() < k]

    def tagged(df: pd.DataFrame, part: bool) -> pd.DataFrame:
        df["part"] = part
        return df

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) == 0:
            return tagged(_empty_pairs(), False)
        partial = int(pdf["ns"].iloc[0]) > 1
        diagonal = symmetric and int(pdf["qb"].iloc[0]) == int(pdf["cb"].iloc[0])
        is_q = pdf["side"].to_numpy() == 0
        is_c = is_q if diagonal else ~is_q
        rows = pdf["row"].to_numpy(dtype=np.int64)
        vals = pdf["val"].to_numpy(dtype=np.float64)
        col_codes, _ = pd.factorize(pdf["col"].to_numpy())
        q_ids, q_row = np.unique(rows[is_q], return_inverse=True)
        c_ids, c_row = np.unique(rows[is_c], return_inverse=True)
        nq, nc = len(q_ids), len(c_ids)
        if nq == 0 or nc == 0:
            return tagged(_empty_pairs(), partial)
        both_ways = symmetric and not diagonal
        qn = np.sqrt(np.bincount(q_row, weights=vals[is_q] ** 2, minlength=nq))
        cn = np.sqrt(np.bincount(c_row, weights=vals[is_c] ** 2, minlength=nc))
        q_row, q_col, q_val = _sorted_by(q_row, col_codes[is_q], vals[is_q])
        c_col, c_row, c_val = _sorted_by(col_codes[is_c], c_row, vals[is_c])
        step = max(1, _SCORE_CHUNK // nc)
        out, back = [], []
        for lo in range(0, nq, step):
            ids = q_ids[lo : lo + step]
            here = slice(*np.searchsorted(q_row, [lo, lo + step]))
            dots = _sparse_products(q_row[here] - lo, q_col[here], q_val[here], c_row, c_col, c_val, len(ids), nc)
            if partial:
                out.append(nonzero(dots, ids, c_ids))
                out += [nonzero(dots.T, c_ids, ids)] if both_ways else []
                continue
            denom = qn[lo : lo + step, None] * cn[None, :]
            with np.errstate(divide="ignore", invalid="ignore"):
                cos = np.where(denom > 0, dots / denom, 0.0)
            out.append(pick(cos, dots, ids, c_ids))
            if both_ways:
                # The other block's rows meet these query rows only, so their lists are merged as they grow.
                back = [first([*back, pick(cos.T, dots.T, c_ids, ids)])]
        return tagged(pd.concat(out + back, ignore_index=True), partial)

    return fn


def spread_tiles(tiles: DataFrame, keys: list[str], n_tiles: int) -> DataFrame:
    """Hash-partition tiles by their key into a fixed number of partitions.

    A tile is one pandas call of real work however few bytes it holds, so
    adaptive execution must not coalesce many tiles into one task; a
    repartition with an explicit count is kept as is, and the grouped kernel
    reuses its partitioning (no second shuffle).  The count is capped by the
    session's shuffle width so a huge tile grid does not become a huge
    number of tasks.
    """
    spark = tiles.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    cap = max(width, 2 * spark.sparkContext.defaultParallelism)
    return tiles.repartition(max(1, min(n_tiles, cap)), *keys)


def _n_blocks(n_rows: int, parallelism: int, max_block: int) -> int:
    """Enough row blocks for the cluster to work in parallel, with blocks of at most ``max_block`` rows."""
    by_size = math.ceil(n_rows / max_block) if n_rows else 1
    by_cores = math.ceil(math.sqrt(2 * parallelism))
    return max(1, by_size, min(by_cores, max(1, n_rows // 64)))


def sparse_cosine_topk(
    entries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    queries: DataFrame | None = None,
    candidates: DataFrame | None = None,
    parallelism: int = 8,
    max_block: int = 16_384,
    cell_budget: int = _CELL_BUDGET,
) -> DataFrame:
    """The ``k`` nearest rows of each query row by cosine of sparse non-negative vectors.

    ``entries`` holds ``(row, col, val)`` with at most one entry per (row, col)
    and ``val >= 0``; ``rows`` holds every row id (``row``), including rows
    whose vector is empty, which are candidates and queries with score 0.
    ``queries`` optionally restricts which rows get neighbour lists, and
    ``candidates`` which rows can be in them.

    Returns ``(row, rank, neighbor, score)``: best first by score rounded to 6
    decimals, ties to the smaller id, the query itself never included.
    """
    spark = entries.sparkSession
    ensure_checkpoint_dir(spark)
    # The inputs are read by several small planning actions and then by the
    # search itself: materialise them once in the shared checkpoint folder,
    # which also cuts the lineage the search would otherwise recompute.
    all_rows = rows.select(F.col("row").cast("long").alias("row")).distinct().checkpoint()
    only = lambda chosen: all_rows if chosen is None else chosen.select(F.col("row").cast("long").alias("row")).distinct().join(all_rows, "row", "left_semi")
    query_rows, candidate_rows = only(queries), only(candidates)
    n_rows = all_rows.count()
    if n_rows == 0:
        return spark.createDataFrame([], "row long, rank int, neighbor long, score double")
    nb = _n_blocks(n_rows, parallelism, max_block)
    e = entries.select(F.col("row").cast("long").alias("row"), "col", F.col("val").cast("double").alias("val")).where(
        F.col("val") != 0
    )
    block = F.pmod(F.xxhash64("row"), F.lit(nb)).cast("int")
    e = e.withColumn("blk", block).checkpoint()
    # Column slices, per block: a block over the cell budget (a very long row
    # lands in it) has its columns hashed into slices; only tiles touching such
    # a block emit partial dot products, every other tile ranks in place.
    sizes = {r["blk"]: r["count"] for r in e.groupBy("blk").count().collect()}
    slices = {b: max(1, math.ceil(sizes.get(b, 0) / cell_budget)) for b in range(nb)}
    q_slices = slices
    symmetric = queries is None and candidates is None
    if symmetric:
        # Every row is a query: score each unordered block pair once.  Block I
        # goes to tiles (I, J >= I) as side 0 and to tiles (J < I, I) as side 1.
        q_side = e.select(
            F.col("blk").alias("qb"), F.explode(F.sequence(F.col("blk"), F.lit(nb - 1))).alias("cb"),
            F.lit(0).alias("side"), "row", "col", "val",
        )
        c_side = e.where(F.col("blk") > 0).select(
            F.explode(F.sequence(F.lit(0), F.col("blk") - 1)).alias("qb"), F.col("blk").alias("cb"),
            F.lit(1).alias("side"), "row", "col", "val",
        )
        pairs = [(i, j) for i in range(nb) for j in range(i, nb)]
    else:
        # Few queries make few blocks, and candidates are copied to those only.
        nqb = min(nb, _n_blocks(query_rows.count(), parallelism, max_block))
        asked = e.join(query_rows, "row", "left_semi").withColumn("qb", F.pmod(F.xxhash64("row"), F.lit(nqb)).cast("int"))
        q_sizes = {r["qb"]: r["count"] for r in asked.groupBy("qb").count().collect()}
        q_slices = {b: max(1, math.ceil(q_sizes.get(b, 0) / cell_budget)) for b in range(nqb)}
        q_side = asked.select(
            "qb", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("cb"), F.lit(0).alias("side"), "row", "col", "val"
        )
        c_side = (e if candidates is None else e.join(candidate_rows, "row", "left_semi")).select(
            F.explode(F.sequence(F.lit(0), F.lit(nqb - 1))).alias("qb"), F.col("blk").alias("cb"), F.lit(1).alias("side"), "row", "col", "val"
        )
        pairs = [(i, j) for i in range(nqb) for j in range(nb)]
    any_partial = max(*slices.values(), *q_slices.values()) > 1
    slice_map = lambda of: F.create_map(*[x for b, v in of.items() for x in (F.lit(b), F.lit(v))])
    n_tiles = sum(max(q_slices[i], slices[j]) for i, j in pairs)
    tiles = q_side.unionByName(c_side).withColumn(
        "ns", F.greatest(slice_map(q_slices)[F.col("qb")], slice_map(slices)[F.col("cb")])
    ).withColumn("slc", F.pmod(F.xxhash64("col"), F.col("ns")).cast("int"))
    tiles = spread_tiles(tiles, ["qb", "cb", "slc"], n_tiles)
    scored = tiles.groupBy("qb", "cb", "slc").applyInPandas(_cosine_tile_fn(k, symmetric), _PART_SCHEMA)
    if any_partial:
        sq = e.groupBy("row").agg(F.sqrt(F.sum(F.col("val") * F.col("val"))).alias("norm"))
        dots = scored.where(F.col("part")).groupBy("q", "c").agg(F.sum("score").alias("dot"))
        summed = (
            dots.join(sq.select(F.col("row").alias("q"), F.col("norm").alias("nq")), "q")
            .join(sq.select(F.col("row").alias("c"), F.col("norm").alias("nc")), "c")
            .select("q", "c", (F.col("dot") / (F.col("nq") * F.col("nc"))).alias("score"))
        )
        scored = scored.where(~F.col("part")).select("q", "c", "score").unionByName(summed)
    else:
        scored = scored.select("q", "c", "score")
    return best_or_smallest(scored, query_rows, candidate_rows, k)


def best_or_smallest(scored: DataFrame, query_rows: DataFrame, candidate_rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the scored pairs (q, c, score) for each query row; lists that are short get the smallest ids at score 0."""
    # The k + 1 smallest row ids, a list of bounded length.
    smallest = [r[0] for r in candidate_rows.orderBy("row").limit(k + 1).collect()]
    pad = query_rows.select(
        F.col("row").alias("q"),
        F.explode(F.array(*[F.lit(int(x)) for x in smallest]).cast("array<long>")).alias("c"),
        F.lit(0.0).alias("score"),
    )
    order = [rank_score("score").desc(), F.col("c").asc()]
    # Pairs are scored once each, so the best ones can be picked before they meet the padding.
    best = top_k_per_key(scored.where(F.col("q") != F.col("c")), ["q"], order, k).select("q", "c", "score")
    cands = best.unionByName(pad.where(F.col("q") != F.col("c"))).groupBy("q", "c").agg(F.max("score").alias("score"))
    ranked = top_k_per_key(cands, ["q"], order, k)
    return ranked.select(
        F.col("q").alias("row"), "rank", F.col("c").alias("neighbor"), "score"
    )


def _product_tile(pdf: pd.DataFrame) -> pd.DataFrame:
    """Products of the rows of one tile's two blocks; a tile of one block has its rows once, as side 0."""
    side = pdf["side"].to_numpy()
    ids, row = np.unique(pdf["row"].to_numpy(dtype=np.int64), return_inverse=True)
    col, val = pd.factorize(pdf["col"])[0], pdf["val"].to_numpy(dtype=np.float64)
    one_block = pdf["i"].iloc[0] == pdf["j"].iloc[0]
    here, there = side == 0, side == (0 if one_block else 1)
    q_ids, q_row = np.unique(row[here], return_inverse=True)
    c_ids, c_row = np.unique(row[there], return_inverse=True)
    c_col, c_row, c_val = _sorted_by(col[there], c_row, val[there])
    dots = _sparse_products(q_row, col[here], val[here], c_row, c_col, c_val, len(q_ids), len(c_ids))
    q, c = np.nonzero(dots)
    a, b, dot = ids[q_ids[q]], ids[c_ids[c]], dots[q, c]
    once = a < b if one_block else np.ones(len(a), bool)
    return pd.DataFrame({"a": np.minimum(a, b)[once], "b": np.maximum(a, b)[once], "dot": dot[once]})


def pair_products(entries: DataFrame, max_block: int = 2048, cell_budget: int = _CELL_BUDGET) -> DataFrame:
    """Dot products, other than 0, of all pairs of sparse rows (row, col, val): a, b, dot with a < b.

    Row blocks meet in tiles as in the neighbour search; where blocks are
    large, tiles hold a slice of the columns and their products add up.
    """
    spark = entries.sparkSession
    ensure_checkpoint_dir(spark)
    e = entries.select(F.col("row").cast("long").alias("row"), "col", F.col("val").cast("double").alias("val")).checkpoint()
    nb = _n_blocks(e.select("row").distinct().count(), spark.sparkContext.defaultParallelism, max_block)
    e = e.withColumn("blk", F.pmod(F.xxhash64("row"), F.lit(nb)).cast("int"))
    largest = e.groupBy("blk").count().agg(F.max("count")).first()[0] or 0
    slices = math.ceil(largest / cell_budget) or 1
    e = e.withColumn("slc", F.pmod(F.xxhash64("col"), F.lit(slices)).cast("int"))
    first = e.select(F.col("blk").alias("i"), F.explode(F.sequence("blk", F.lit(nb - 1))).alias("j"), "slc", F.lit(0).alias("side"), "row", "col", "val")
    second = e.where("blk > 0").select(F.explode(F.sequence(F.lit(0), F.col("blk") - 1)).alias("i"), F.col("blk").alias("j"), "slc", F.lit(1).alias("side"), "row", "col", "val")
    tiles = spread_tiles(first.unionByName(second), ["i", "j", "slc"], nb * (nb + 1) // 2 * slices)
    products = tiles.groupBy("i", "j", "slc").applyInPandas(_product_tile, "a long, b long, dot double")
    return products.groupBy("a", "b").agg(F.sum("dot").alias("dot"))


# --- dense dot-product top-N -------------------------------------------------

_TOPN_SCHEMA = T.StructType([
    T.StructField("user", T.LongType()),
    T.StructField("item", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def _dot_tile_fn(n: int, width: int, with_seen: bool):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        side = pdf["side"].to_numpy()
        u = pdf[side == 0]
        it = pdf[side == 1]
        if len(u) == 0 or len(it) == 0:
            return pd.DataFrame({"user": [], "item": [], "score": []}).astype(
                {"user": "int64", "item": "int64", "score": "float64"}
            )
        u_ids = u["id"].to_numpy(dtype=np.int64)
        i_ids = it["id"].to_numpy(dtype=np.int64)
        um = np.stack(u["vec"].to_numpy()).astype(np.float64).reshape(len(u), width)
        im = np.stack(it["vec"].to_numpy()).astype(np.float64).reshape(len(it), width)
        left_out = np.empty((0, 2), dtype=np.int64)
        if with_seen:
            seen = pdf[side == 2]
            ui = pd.Index(u_ids).get_indexer(seen["id"].to_numpy(dtype=np.int64))
            ii = pd.Index(i_ids).get_indexer(seen["item"].to_numpy(dtype=np.int64))
            left_out = np.column_stack([ui, ii])[(ui >= 0) & (ii >= 0)]
            left_out = left_out[np.argsort(left_out[:, 0], kind="stable")]
        parts = []
        step = max(1, _DOT_CHUNK // len(i_ids))
        for lo in range(0, len(u_ids), step):
            scores = um[lo : lo + step] @ im.T
            start, stop = np.searchsorted(left_out[:, 0], [lo, lo + step])
            scores[left_out[start:stop, 0] - lo, left_out[start:stop, 1]] = -np.inf
            qi, ci = _best_pairs(scores, i_ids, n)
            parts.append(pd.DataFrame({"user": u_ids[qi + lo], "item": i_ids[ci], "score": scores[qi, ci]}))
        return pd.concat(parts, ignore_index=True)

    return fn


def _by_length(items: DataFrame, n_blocks: int) -> tuple[DataFrame, list[float]]:
    """Put items into ``n_blocks`` blocks of similar size, longest vectors first: block ``ib``, and each block's longest length."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    sized = items.withColumn("length", length)
    # A tiny share by id keeps items of equal length from falling into one block.
    place = (F.xxhash64("id") / 2.0**64 + 0.5) * 1e-7
    sized = sized.withColumn("place", F.col("length") * (1 + place) + place * 1e-6).checkpoint()
    cuts = sized.approxQuantile("place", [k / n_blocks for k in range(1, n_blocks)], 0.1 / n_blocks)
    above = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut >= F.col("place"))
    blocked = sized.withColumn("ib", F.size(above)).drop("place").checkpoint()
    longest = {r["ib"]: r["longest"] for r in blocked.groupBy("ib").agg(F.max("length").alias("longest")).collect()}
    return blocked.drop("length"), [longest.get(k, 0.0) for k in range(n_blocks)]


def dot_topn(
    users: DataFrame,
    items: DataFrame,
    n: int,
    *,
    width: int,
    seen: DataFrame | None = None,
    parallelism: int = 8,
    user_block: int = 65_536,
    item_block: int = 8192,
) -> DataFrame:
    """For every user, the ``n`` items with the highest dot product of their vectors.

    ``users`` and ``items`` are ``(id, features)`` with vectors of length
    ``width``.  ``seen`` optionally lists ``(user_id, movie_id)`` pairs to leave
    out; each pair is routed to at most one tile, so excluding a user's history
    costs one pass over it.  Returns ``(user, rank, item, score)`` ranked by score
    rounded to 6 decimals, ties to the smaller item id.

    Items are in blocks by the length of their vectors.  Every user is scored
    against the block of the longest ones first.  No dot product exceeds the
    product of the two lengths, so the user's n-th best score so far tells
    which further blocks can't add anything, and the user isn't sent there.
    Items are copied to every block of users, so these are large.
    """
    spark = users.sparkSession
    ensure_checkpoint_dir(spark)
    # Users are read for each round of scoring, and finding them can take passes over the ratings.
    users = users.select("id", "features").checkpoint()
    n_users = users.count()
    n_items = items.count()
    if n_users == 0 or n_items == 0:
        return spark.createDataFrame([], "user long, rank int, item long, score double")
    nub = max(1, math.ceil(n_users / user_block), min(parallelism, max(1, n_users // 256)))
    nib = max(1, math.ceil(n_items / item_block))
    vector = F.col("features").cast("array<double>").alias("vec")
    u = users.select(F.col("id").cast("long").alias("id"), vector).withColumn("ub", F.pmod(F.xxhash64("id"), F.lit(nub)).cast("int"))
    i = items.select(F.col("id").cast("long").alias("id"), "features")
    if nib > 1:
        i, longest = _by_length(i, nib)
    else:
        i = i.withColumn("ib", F.lit(0))
    i = i.select("id", vector, "ib")
    if seen is not None:
        pairs = seen.select(F.col("user_id").cast("long").alias("id"), F.col("movie_id").cast("long").alias("item")).distinct()
        # Pairs of users or items without a vector never reach a tile.
        seen = pairs.join(u.select("id", "ub"), "id").join(i.select(F.col("id").alias("item"), "ib"), "item")
        # With several blocks the pairs are read twice.
        seen = seen.checkpoint() if nib > 1 else seen
    first = _score_blocks(u.withColumn("ib", F.lit(0)), i, seen, n, width, nub)
    order = [rank_score("score").desc(), F.col("item").asc()]
    if nib > 1:
        first = first.checkpoint()
        scored = first.groupBy("user").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("worst"))
        reach = blocks_in_reach(u.join(scored, u["id"] == scored["user"], "left"), longest, n)
        first = first.unionByName(_score_blocks(reach, i, seen, n, width, nub * (nib - 1)))
    return top_k_per_key(first, ["user"], order, n).select("user", "rank", "item", "score")


def blocks_in_reach(users: DataFrame, longest: list[float], n: int) -> DataFrame:
    """One row (id, vec, ub, ib) for each user and each block after the first that can still hold one of the user's best ``n``.

    ``users`` also has the number of items found so far and the worst of their scores.
    """
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x))
    # Scores that differ by less than a millionth can rank as equal.
    can_matter = lambda block_length: (F.coalesce("found", F.lit(0)) < n) | (length * block_length * (1 + 1e-9) + 2e-6 >= F.col("worst"))
    blocks = F.array(*(F.struct(F.lit(k).alias("ib"), F.lit(x).alias("longest")) for k, x in enumerate(longest) if k))
    return users.select("id", "vec", "ub", F.explode(F.filter(blocks, lambda b: can_matter(b["longest"]))["ib"]).alias("ib"))


def _score_blocks(users: DataFrame, items: DataFrame, seen: DataFrame | None, n: int, width: int, n_tiles: int) -> DataFrame:
    """Each user's best ``n`` items of every block that it is sent to (id, vec, ub, ib): (user, item, score)."""
    no_item, no_vector = F.lit(None).cast("long").alias("item"), F.lit(None).cast("array<double>").alias("vec")
    asked = users.select("ub", "ib").distinct()
    tiles = users.select("ub", "ib", F.lit(0).alias("side"), "id", no_item, "vec")
    tiles = tiles.unionByName(items.join(asked, "ib").select("ub", "ib", F.lit(1).alias("side"), "id", no_item, "vec"))
    if seen is not None:
        left_out = seen.join(users.select("id", "ib"), ["id", "ib"], "left_semi")
        tiles = tiles.unionByName(left_out.select("ub", "ib", F.lit(2).alias("side"), "id", "item", no_vector))
    return score_tiles(spread_tiles(tiles, ["ub", "ib"], n_tiles), n, width, with_seen=seen is not None)


def score_tiles(tiles: DataFrame, n: int, width: int, with_seen: bool = False) -> DataFrame:
    """Run the dot-product kernel on prepared tiles ``(ub, ib, side, id, item, vec)``.

    Side 0 rows are users, side 1 items, side 2 (user, item) pairs to leave out.
    Returns each tile's best ``n`` items per user: ``(user, item, score)``.
    """
    return tiles.groupBy("ub", "ib").applyInPandas(_dot_tile_fn(n, width, with_seen), _TOPN_SCHEMA)
