"""Approximate operators stay within their stated error bounds against the exact versions."""

from __future__ import annotations

import pandas as pd

from reelrank.operators.approx import heavy_hitters


def _recall(approx: pd.DataFrame, exact: pd.DataFrame, key: str, item: str) -> float:
    """Share of returned neighbours whose score reaches the exact 10th-best score of their query."""
    tenth = exact.groupby(key)["score"].min().round(6)
    a = approx.assign(th=approx[key].map(tenth))
    ok = (a["score"].round(6) >= a["th"]) | a["th"].isna()
    return ok.groupby(a[key]).mean().mean()


def test_sketch_estimates_never_fall_below_the_count(spark):
    """With far fewer counters than values, estimates stay between the count and the stated bound."""
    rows = spark.range(200_000).selectExpr("if(id % 3 = 0, id % 7, id % 50021) AS movie_id")
    true = {r.movie_id: r["count"] for r in rows.groupBy("movie_id").count().collect()}
    got = heavy_hitters(rows, "movie_id", 7, tracked=1000).collect()
    assert {r.movie_id for r in got} == set(range(7)) and [r["rank"] for r in got] == list(range(1, 8))
    assert all(true[r.movie_id] <= r.est_count <= true[r.movie_id] + 0.0035 * 200_000 for r in got)
