"""Top-N search over item blocks by length, against scoring everything."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import blocked


def made_up_factors(spark, rng, n_users=60, n_items=300, width=5):
    users = rng.normal(size=(n_users, width)).astype(np.float32)
    # Few long vectors and many short ones, of many equal lengths.
    items = (rng.normal(size=(n_items, width)) * (rng.random((n_items, 1)) ** 6) * 9).astype(np.float32)
    items[50:120] = items[50]
    users[0] = 0
    table = lambda m: spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(m)], "id int, features array<float>")
    return users.astype(float), items.astype(float), table(users), table(items)


@pytest.mark.parametrize("with_seen", [False, True])
def test_same_lists_as_scoring_everything(spark, with_seen):
    rng = np.random.default_rng(2)
    users, items, u, i = made_up_factors(spark, rng)
    seen = {(int(a), int(b)) for a, b in zip(rng.integers(0, 70, 4000), rng.integers(0, 310, 4000))} if with_seen else set()
    seen |= {(3, k) for k in range(296)} if with_seen else set()
    table = spark.createDataFrame(sorted(seen), "user_id int, movie_id int") if seen else None
    found = blocked.dot_topn(u, i, 8, width=5, seen=table, item_block=40).collect()
    expected = []
    for a, row in enumerate(users @ items.T):
        best = sorted((-round(x, 6), k) for k, x in enumerate(row) if (a, k) not in seen)[:8]
        expected += [(a, rank, k) for rank, (_, k) in enumerate(best, 1)]
    assert sorted((r.user, r.rank, r.item) for r in found) == expected


def test_blocks_out_of_reach_are_skipped(spark):
    users = spark.createDataFrame([(1, [3.0, 4.0], 0, 2, 10.0), (2, [3.0, 4.0], 0, 1, 10.0), (3, [3.0, 4.0], 0, None, None), (4, [0.3, 0.4], 0, 2, 9.0)], "id long, vec array<double>, ub int, found int, worst double")
    reach = blocked.blocks_in_reach(users, [9.0, 2.5, 2.0, 1.9, 0.0], 2).groupBy("id").agg(F.sort_array(F.collect_list("ib")).alias("ib"))
    assert {r.id: r.ib for r in reach.collect()} == {1: [1, 2], 2: [1, 2, 3, 4], 3: [1, 2, 3, 4]}


@pytest.mark.parametrize("k", [1, 3])
def test_best_pairs_are_those_of_a_full_sort(k):
    rng = np.random.default_rng(5)
    # Rows with few ties, with many, with nothing else, and with entries left out.
    scores = np.vstack([rng.normal(size=(20, 200)), rng.integers(0, 3, size=(20, 200)) + rng.random((20, 200)) * 1e-7, np.zeros((2, 200))])
    scores[rng.random(scores.shape) < 0.3] = -np.inf
    scores[5, 2:] = scores[6] = -np.inf
    ids = rng.permutation(1000)[:200]
    row, col = blocked._best_pairs(scores, ids, k)
    found = {r: [int(ids[c]) for c in col[row == r]] for r in range(len(scores))}
    expected = {r: [i for _, i in sorted((-np.floor(s * 1e6 + 0.5) if s >= 0 else np.floor(-s * 1e6 + 0.5), int(i)) for s, i in zip(line, ids) if s > -np.inf)[:k]] for r, line in enumerate(scores)}
    assert found == expected


def test_users_and_their_history_are_read_once(spark):
    _, _, u, i = made_up_factors(spark, np.random.default_rng(3))
    read = spark.sparkContext.accumulator(0)

    def count(x):
        read.add(1)
        return x

    counted = F.udf(count, "int").asNondeterministic()
    seen = spark.createDataFrame([(k, k) for k in range(60)], "user_id int, movie_id int")
    blocked.dot_topn(u.withColumn("id", counted("id")), i, 4, width=5, seen=seen.withColumn("user_id", counted("user_id")), item_block=40).collect()
    assert read.value == 120


def test_items_are_copied_to_few_blocks_of_users(spark, monkeypatch):
    """Each copy is shuffled, so 20,000 users must not be cut into many blocks."""
    sent, spread = [], blocked.spread_tiles

    def counted(tiles, *args):
        sent.append(tiles.count())
        return spread(tiles, *args)

    monkeypatch.setattr(blocked, "spread_tiles", counted)
    users = spark.range(20_000).select("id", F.expr("array(1.0D, 1 + id / 20000)").alias("features"))
    items = spark.range(3000).select("id", F.expr("array(1.0D, id / 3000)").alias("features"))
    best = blocked.dot_topn(users, items, 1, width=2, parallelism=1)
    assert best.where("item = 2999").count() == 20_000
    assert sum(sent) <= 20_000 + 2 * 3000
