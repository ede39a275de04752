"""Equal-size tiles by distributed selection: the rows are counted, never sorted.

A tile ends at the row of a known position in a total order: a whole-number
metric, ties by a string key. Each such cut row is found by counting in
narrowing ranges. A pass counts the rows of every open range by bucket, up to
``BUCKETS`` a range; the bucket that holds the wanted position, cut down to the
values found in it, is the next range. Once a range holds one metric value only, the
same is done with the next letters of the key. Ranges with few rows are fetched and
the cut is read off. All cuts share each pass, and a pass sends counts alone
through the shuffle, so a value that a third of all rows share costs no more than others.
"""

from __future__ import annotations

from collections.abc import Mapping
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that one pass parts a range of metric values into.
BUCKETS = 2048
#: Most rows of a range that are fetched to read off its cuts.
FETCHED = 50_000
#: More than any letter's code point.
LETTERS = 1 << 21


#: Comes after every key of its beginning.
LAST_KEY = chr(0x10FFFF)


class Cut(NamedTuple):
    """The last row of a tile."""

    value: int
    key: str


class Range(NamedTuple):
    """Consecutive rows of the order."""

    metric: str
    low: int
    high: int
    #: How all keys of the range begin.
    prefix: str
    #: Rows before the range, and in it.
    before: int
    rows: int

    def holds(self, key: str) -> Column:
        inside = F.col(self.metric).between(self.low, self.high)
        return inside & F.col(key).startswith(self.prefix) if self.low == self.high else inside

    def bucket(self, key: str) -> Column:
        """Number of the part a row of the range falls into; grows with the order."""
        if self.low < self.high:
            width = -(-(self.high - self.low + 1) // BUCKETS)
            return F.expr(f"(`{self.metric}` - ({self.low}L)) div {width}L")
        first, second = [F.ascii(F.substring(key, len(self.prefix) + k, 1)).cast("long") for k in (1, 2)]
        return first * LETTERS + second

    def part(self, bucket: int, low: int, high: int, before: int, rows: int) -> Range:
        """The rows of one bucket, whose metric lies between ``low`` and ``high``."""
        letters = "" if self.low < self.high else "".join(chr(x) for x in divmod(bucket, LETTERS) if x)
        return Range(self.metric, low, high, self.prefix + letters, before, rows)


def last_positions(n: int, tiles: int) -> list[int]:
    """1-based position of the last row of each tile but the last, the first ``n mod tiles`` one larger."""
    q, x = divmod(n, tiles)
    return [j * q + min(j, x) for j in range(1, tiles)]


def find_cuts(rows: DataFrame, metrics: list[str], key: str, tiles: int, slack: float = 0.0) -> dict[str, list[Cut]]:
    """The cuts of each metric in the order (metric, ``key``), both ascending.

    ``rows`` is read once a pass, so it should be a written table. The metrics
    are longs without nulls, ``key`` is a string without nulls or repeats. With
    ``slack``, a cut may lie up to that share of all rows behind its position,
    which saves passes.
    """
    found = rows.agg(F.count("*"), F.min(key), F.max(key), *[f(m) for m in metrics for f in (F.min, F.max)]).first()
    n, first_key, last_key, *bounds = found
    if not n:
        return {m: [] for m in metrics}
    wanted: dict[Range, set[int]] = {}
    for m, low, high in zip(metrics, bounds[::2], bounds[1::2], strict=True):
        wanted[Range(m, low, high, commonprefix([first_key, last_key]), 0, n)] = set(last_positions(n, tiles))
    cuts: dict[tuple[str, int], Cut] = {}
    enough = int(slack * n)

    while wanted:
        cuts |= _read_off(rows, {r: p for r, p in wanted.items() if r.rows <= FETCHED}, key)
        narrower: dict[Range, set[int]] = {}
        for r, parts in _count(rows, [r for r in wanted if r.rows > FETCHED], key).items():
            for position in wanted[r]:
                part = next(x for x in parts if position <= x.before + x.rows)
                if part.rows <= enough and part.low < part.high:
                    cuts[r.metric, position] = Cut(part.high, LAST_KEY)
                elif part.rows <= enough:
                    cuts[r.metric, position] = Cut(part.high, part.prefix + LAST_KEY)
                else:
                    narrower.setdefault(part, set()).add(position)
        wanted = narrower
    return {m: [cuts[m, p] for p in last_positions(n, tiles)] for m in metrics}


def _entries(rows: DataFrame, ranges: list[Range], key: str, bucket: bool) -> DataFrame:
    """``place`` (of the range), ``value`` and ``bucket``, or else ``key``, of all rows in ``ranges``."""
    entries = [F.when(r.holds(key), F.struct(
        F.lit(i).alias("place"), F.col(r.metric).alias("value"),
        (r.bucket(key) if bucket else F.col(key)).alias("bucket" if bucket else "key"))) for i, r in enumerate(ranges)]
    return rows.select(F.explode(F.array(*entries)).alias("e")).where("e IS NOT NULL").select("e.*")


def _read_off(rows: DataFrame, wanted: dict[Range, set[int]], key: str) -> dict[tuple[str, int], Cut]:
    """The cuts at the wanted positions of small ranges, by metric and position."""
    cuts: dict[tuple[str, int], Cut] = {}
    if wanted:
        found = _entries(rows, list(wanted), key, False).toArrow().sort_by(
            [("place", "ascending"), ("value", "ascending"), ("key", "ascending")])
        first = 0
        for r, positions in wanted.items():
            for position in positions:
                at = first + position - r.before - 1
                cuts[r.metric, position] = Cut(found["value"][at].as_py(), found["key"][at].as_py())
            first += r.rows
    return cuts


def _count(rows: DataFrame, ranges: list[Range], key: str) -> dict[Range, list[Range]]:
    """The parts of large ranges that hold rows, in order."""
    if not ranges:
        return {}
    counted = _entries(rows, ranges, key, True).groupBy("place", "bucket").agg(
        F.min("value"), F.max("value"), F.count("*"))
    found: dict[Range, list[Range]] = {r: [] for r in ranges}
    before = [r.before for r in ranges]
    for place, bucket, low, high, n in sorted(counted.collect()):
        found[ranges[place]].append(ranges[place].part(bucket, low, high, before[place], n))
        before[place] += n
    return found


def tile(metric: str, key: str, cuts: list[Cut]) -> Column:
    """1 for the rows up to the first cut, 2 for those up to the second, and so on."""
    after = [(F.col(metric) > c.value) | ((F.col(metric) == c.value) & (F.col(key) > c.key)) for c in cuts]
    return sum((x.cast("long") for x in after), F.lit(1).cast("long"))


def with_tiles(rows: DataFrame, metrics: Mapping[str, str], key: str, tiles: int, slack: float = 0.0) -> DataFrame:
    """Add, for each output name of ``metrics``, the tile of the metric it names, like SQL's NTILE.

    See `find_cuts` for what ``rows`` must hold. Without rows, nothing is read further.
    """
    cuts = find_cuts(rows, list(metrics.values()), key, tiles, slack)
    return rows.withColumns({out: tile(metric, key, cuts[metric]) for out, metric in metrics.items()})
