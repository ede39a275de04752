"""round_ratio against Python's exact Decimal rounding, ties included."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerline.functions import round_ratio


def exact(a, b, places, factor, mode):
    if b == 0:
        return None
    q = Decimal(factor) * Decimal(a) / Decimal(b)
    return float((Decimal(factor) * Decimal(a) / Decimal(b)).quantize(
        Decimal(1).scaleb(-places), rounding=mode)) if q is not None else None


def test_half_up_and_half_even_match_decimal(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(-10**6, 10**6)) for _ in range(400)]
    pairs += [(1, 8), (3, 16), (-3, 16), (5, 1000), (-5, 1000), (1, 0), (0, 5), (25, 1000),
              (35, 1000), (45, 1000), (499999, 100000000)]
    df = spark.createDataFrame([(str(a), b) for a, b in pairs], "a string, b long").select(
        F.col("a").cast("decimal(20,0)").alias("a"), "b")
    out = df.select(
        round_ratio("a", "b", 2).alias("up2"),
        round_ratio("a", "b", 1, factor=1, half_even=True).alias("even1"),
        round_ratio("a", "b", 2, factor=1).alias("up2f1")).collect()
    for (a, b), row in zip(pairs, out):
        assert row["up2"] == exact(a, b, 2, 100, ROUND_HALF_UP), (a, b)
        assert row["even1"] == exact(a, b, 1, 1, ROUND_HALF_EVEN), (a, b)
        assert row["up2f1"] == exact(a, b, 2, 1, ROUND_HALF_UP), (a, b)


def test_decimal_operands_with_cents(spark):
    rows = [("247.09", "176.38"), ("0.01", "3.00"), ("-80.00", "247.09"), ("1.00", "0.00")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        F.col("a").cast("decimal(12,2)").alias("a"), F.col("b").cast("decimal(12,2)").alias("b"))
    got = [r[0] for r in df.select(round_ratio(F.col("a") - F.col("b"), "b", 2)).collect()]
    expected = [exact(Decimal(a) - Decimal(b), Decimal(b), 2, 100, ROUND_HALF_UP)
                if Decimal(b) != 0 else None for a, b in rows]
    assert got == expected
