"""Allow and block rules for page addresses, looked up in a sorted digest array.

A rule is ``host/path-prefix`` with a verdict. It fits its host and every
subdomain of it when the address's path starts with the rule's path; the
longest fitting rule decides, of equally long ones that with the longer host.

The rules' 64-bit xxhash digests lie in one file, sorted, with the rule strings
behind them. Spark sends the file to every executor, whose tasks memory-map it,
so workers of a machine share one copy. A batch of addresses asks for all its
possible rules with one vectorised binary search; the stored strings confirm
each hit, so a digest collision cannot decide.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table

#: Blocks one top-level domain but for a section, and one section of two others.
SECTION_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
                 "org/fr/": "allow"}


class RuleIndex:
    """The file of a rule set: count, path lengths, digests, string ends, verdicts, strings."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        rules, lengths = (int(x) for x in data[:16].view(np.uint64))
        at = 16
        parts = []
        for n in (lengths, rules, rules):
            parts.append(data[at:at + 8 * n].view(np.uint64))
            at += 8 * n
        self.path_lengths, self.digests, self.ends = parts
        self.blocks, self.strings = data[at:at + rules], data[at + rules:]

    @staticmethod
    def write(rules: Mapping[str, str], path: str) -> None:
        """Write the index of ``rules`` (rule to ``allow`` or ``block``)."""
        for rule, verdict in rules.items():
            if "/" not in rule or rule.startswith("/") or verdict not in ("allow", "block"):
                raise ValueError(f"not a rule: {rule!r}: {verdict!r}")
        ordered = sorted((xxhash.xxh64_intdigest(rule), rule) for rule in rules)
        strings = [rule.encode() for _, rule in ordered]
        lengths = sorted({len(rule) - rule.index("/") for rule in rules})
        with open(path, "wb") as file:
            for part in ([len(ordered), len(lengths)], lengths, [d for d, _ in ordered],
                         np.cumsum([len(s) for s in strings])):
                file.write(np.array(part, np.uint64).tobytes())
            file.write(bytes(rules[rule] == "block" for _, rule in ordered))
            file.write(b"".join(strings))

    def find(self, candidates: list[str]) -> list[int]:
        """Position of each candidate among the rules, or -1."""
        asked = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        at = np.searchsorted(self.digests, asked)
        found = np.full(len(asked), -1)
        hits = np.flatnonzero(at < len(self.digests))
        for i in hits[self.digests[at[hits]] == asked[hits]]:
            k = at[i]
            while k < len(self.digests) and self.digests[k] == asked[i]:
                if self.rule(k) == candidates[i]:
                    found[i] = k
                k += 1
        return found.tolist()

    def rule(self, k: int) -> str:
        return self.strings[int(self.ends[k - 1]) if k else 0:int(self.ends[k])].tobytes().decode()

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule that could fit, the deciding one first."""
        if not host:
            return []
        labels = host.split(".")
        hosts = [".".join(labels[k:]) for k in range(len(labels))]
        made = [(len(h) + int(n), len(h), h + path[:int(n)]) for h in hosts if h
                for n in self.path_lengths if n <= len(path)]
        return [rule for _, _, rule in sorted(made, reverse=True)]


@cache
def _opened(path: str) -> RuleIndex:
    return RuleIndex(path)


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each address.

    ``host`` follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; ``path`` is the rest up to ``?``, ``#`` or the end. Both are
    empty for a null address or one without ``://``. ``rule`` is null where none
    fits, and ``verdict`` is then ``default``. Columns of ``pages`` with one of
    these four names are replaced. ``rules`` is held by the caller, so its size
    is set by those who keep the list, not by the pages.
    """
    spark = pages.sparkSession
    name = "rules-" + xxhash.xxh3_128_hexdigest(repr(sorted(rules.items())))
    staged = os.path.join(SparkFiles.getRootDirectory(), f"made-{name}")  # Spark's own folder
    os.makedirs(staged, exist_ok=True)
    if not os.path.exists(os.path.join(staged, name)):
        RuleIndex.write(rules, os.path.join(staged, name))
        spark.sparkContext.addFile(os.path.join(staged, name))

    @F.pandas_udf("rule string, verdict string")
    def decided(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        index = _opened(SparkFiles.get(name))
        asked = [index.candidates(h, p) for h, p in zip(host, path, strict=True)]
        found = iter(index.find([rule for some in asked for rule in some]))
        best = [next((k for k in [next(found) for _ in some] if k >= 0), None) for some in asked]
        return pd.DataFrame({
            "rule": [None if k is None else index.rule(k) for k in best],
            "verdict": [default if k is None else "block" if index.blocks[k] else "allow" for k in best]})

    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url_col, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(part(1), upper, upper.lower()), "path": part(2)}) \
        .withColumn("decided", decided("host", "path")) \
        .withColumns({"rule": F.col("decided.rule"), "verdict": F.col("decided.verdict")}).drop("decided")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every address of the ``pages`` table by ``SECTION_RULES``."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), SECTION_RULES).drop("url")
