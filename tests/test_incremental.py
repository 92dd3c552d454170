"""Neighbour lists that are kept up to date equal those of a full search."""

from __future__ import annotations

import random

import pytest

from reelrank.operators import blocked


def test_products_in_column_slices(spark):
    rows = [(r, c, float(1 + (r * c) % 5)) for r in range(30) for c in range(r % 7, 40, 3)]
    entries = spark.createDataFrame(rows, "row int, col int, val double")
    plain = {}
    for r, c, v in rows:
        for s, d, w in rows:
            if r < s and c == d:
                plain[r, s] = plain.get((r, s), 0) + v * w
    for budget in (50, 10**6):
        assert {(x.a, x.b): x.dot for x in blocked.pair_products(entries, max_block=8, cell_budget=budget).collect()} == plain
