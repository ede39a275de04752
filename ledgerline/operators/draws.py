"""Reproducible random draws as Column expressions.

A draw is a uniform number hashed from (seed, purpose, row key), so it is
the same whatever the partitioning, the row order or the number of
executors, and a lost task recomputes exactly the values it lost. Draws with
different purposes or keys are independent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) determined by (seed, purpose, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def choose(u: Column, values: Sequence, weights: Sequence[float]) -> Column:
    """The value whose cumulative-weight interval holds ``u``."""
    total = float(sum(weights))
    expr = None
    acc = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        acc += weight / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def weighted_choice(df: DataFrame, key: str | Sequence[str], values: Sequence,
                    weights: Sequence[float], out: str, seed: int = 42,
                    purpose: str | None = None) -> DataFrame:
    """Add ``out`` drawn from ``values`` with the given weights, keyed by ``key``."""
    keys = [key] if isinstance(key, str) else list(key)
    u = uniform(seed, purpose or out, *keys)
    return df.withColumn(out, choose(u, list(values), list(weights)))


def seasonal_weight(day: dt.date) -> float:
    """Day weight of the shop's sales calendar: Nov-Dec 3.0, Jun-Aug 1.4, Jan 1.3, else 1.0."""
    if day.month in (11, 12):
        return 3.0
    if day.month in (6, 7, 8):
        return 1.4
    if day.month == 1:
        return 1.3
    return 1.0


def _month_spans(start: dt.date, end: dt.date) -> list[tuple[dt.date, int]]:
    spans = []
    first = start
    while first <= end:
        nxt = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
        last = min(end, nxt - dt.timedelta(days=1))
        spans.append((first, (last - first).days + 1))
        first = nxt
    return spans


def seasonal_date(u_month: Column, u_day: Column, start: dt.date, end: dt.date,
                  weight: Callable[[dt.date], float] = seasonal_weight) -> Column:
    """A date in [start, end] with P(day) proportional to ``weight(day)``.

    Weights are constant within a calendar month, so the month is drawn by
    its total weight and the day uniformly within it: no calendar table and
    no join, only two small literal arrays (one entry per month in range).
    """
    spans = _month_spans(start, end)
    masses = [n * weight(first) for first, n in spans]
    total = sum(masses)
    cuts, acc = [], 0.0
    for mass in masses[:-1]:
        acc += mass / total
        cuts.append(acc)
    index = F.size(F.filter(F.array(*[F.lit(c) for c in cuts] or [F.lit(2.0)]),
                            lambda c: c <= u_month)) + 1
    firsts = F.element_at(F.array(*[F.lit(first) for first, _ in spans]), index)
    days = F.element_at(F.array(*[F.lit(n) for _, n in spans]), index)
    return F.date_add(firsts, F.floor(u_day * days).cast("int"))


def seasonal_dates(df: DataFrame, key: str, out: str, start: dt.date = dt.date(2024, 1, 1),
                   end: dt.date = dt.date(2025, 12, 31), seed: int = 42,
                   purpose: str | None = None,
                   weight: Callable[[dt.date], float] = seasonal_weight) -> DataFrame:
    """Add ``out``: a random date in [start, end] keyed by ``key``, a day's
    chance proportional to ``weight(day)`` (constant within a month)."""
    purpose = purpose or out
    return df.withColumn(out, seasonal_date(uniform(seed, f"{purpose}:month", key),
                                            uniform(seed, f"{purpose}:day", key), start, end,
                                            weight))
