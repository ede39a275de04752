"""Distributed equal-size tiles against a brute-force NTILE."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import selection
from ledgerline.operators.ranking import global_rank


def brute_tiles(rows, key, tiles):
    ordered = sorted(rows, key=key)
    n = len(ordered)
    q, x = divmod(n, tiles)
    out, pos = {}, 0
    for tile in range(1, tiles + 1):
        size = q + 1 if tile <= x else q
        for r in ordered[pos:pos + size]:
            out[r[0]] = tile
        pos += size
    return out


@pytest.mark.parametrize("fetched", [1, 3, 5_000])
@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 29, 400])
def test_selected_tiles_match_ntile(spark, monkeypatch, n, fetched):
    monkeypatch.setattr(selection, "FETCHED", fetched)
    monkeypatch.setattr(selection, "BUCKETS", 5)
    rng = random.Random(n)
    # Few distinct values in "ties", so long runs of them are split by keys of any length and script.
    keys = rng.sample([f"{a}{i}{b}" for a in ("", "C", "C0", "é", "漢", "🙂") for i in range(n) for b in ("", "x")], n)
    rows = [(k, rng.choice([-5, 1, 1, 1, 2, 3]), rng.choice([rng.randrange(-1000, 1000), 1 << 61])) for k in keys]
    df = spark.createDataFrame(rows, "id string, ties long, spread long").repartition(2)
    got = selection.with_tiles(df, {"a": "ties", "b": "spread"}, "id", 4).collect()
    assert {r.id: r.a for r in got} == brute_tiles(rows, lambda r: (r[1], r[0]), 4)
    assert {r.id: r.b for r in got} == brute_tiles(rows, lambda r: (r[2], r[0]), 4)


def test_tiles_of_nothing(spark):
    assert selection.with_tiles(spark.createDataFrame([], "id string, m long"), {"t": "m"}, "id", 4).collect() == []


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("k"), F.col("id"))
    ranked = global_rank(df, [F.col("k").asc(), F.col("id").asc()], "r").collect()
    assert sorted(r["r"] for r in ranked) == list(range(1, 1001))
    by_rank = sorted(ranked, key=lambda r: r["r"])
    assert [(r["k"], r["id"]) for r in by_rank] == sorted((r["k"], r["id"]) for r in ranked)
