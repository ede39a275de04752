"""Token counts of texts under a byte-level BPE vocabulary, without encoding them.

A word starts as one symbol per byte. A heap holds its adjacent pairs by rank;
the lowest is popped and merged, and a linked list of the symbols gives the new
neighbours. The count is the number of bytes less the merges made: no token ids
are looked up or kept. Work per word grows as n log n, so a very long one is no trap.

Counts of short words are remembered by each worker, up to ``REMEMBERED`` of them.
"""

from __future__ import annotations

import json
import os
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table

REMEMBERED = 600_000
#: How byte-level vocabularies cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes are written as themselves, the others as the letters from 256 on.
    """
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordCounts(dict):
    """Number of tokens by word; counts a word when it is first asked for."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        model = json.loads(tokenizer_json)["model"]
        number: dict[str, int] = dict(byte_letters())
        #: For two adjacent symbols: the rank of their merge, and what they become.
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            made = number.setdefault(left + right, len(number))
            self.merges[number[left], number[right]] = rank, made

    def __missing__(self, word: str) -> int:
        count = self.merged(word.encode())
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def merged(self, word: bytes) -> int:
        """Symbols left when no adjacent pair of ``word`` can be merged."""
        merges, symbols, end = self.merges, list(word), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        heap = [(*merges[pair], at, pair) for at, pair in enumerate(zip(word, word[1:], strict=False))
                if pair in merges]
        heapify(heap)
        left = end
        while heap:
            _, made, at, pair = heappop(heap)
            gone = after[at]
            if gone == end or (symbols[at], symbols[gone]) != pair:
                continue  # one of the two has been merged otherwise
            symbols[at], symbols[gone] = made, -1
            after[at] = then = after[gone]
            before[then] = at
            left -= 1
            for first, second in ((before[at], at), (at, then)):
                if first >= 0 and second < end:
                    pair = symbols[first], symbols[second]
                    if pair in merges:
                        heappush(heap, (*merges[pair], first, pair))
        return left


class TextCounter:
    """Number of tokens of a text, as the tokenizer's own encoder gives it."""

    def __init__(self, tokenizer_json: str):
        added = json.loads(tokenizer_json)["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that take white space or whole words only are not supported")
        strings = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, strings)) or r"(?!)")
        self.words = regex.compile(WORDS)
        self.count = WordCounts(tokenizer_json).__getitem__

    def __call__(self, text: str) -> int:
        parts = self.added.split(text)
        return len(parts) - 1 + sum(sum(map(self.count, self.words.findall(part))) for part in parts)


_counters: dict[int, TextCounter] = {}


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Tokens of a text column, special ones not added; null counts as empty.

    ``tokenizer_file`` is the JSON file of a byte-level BPE vocabulary, read where
    the job is started. Strings of its added tokens inside a text are one token each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = SparkSession.active().sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        key = hash(sent.value)
        if key not in _counters:
            _counters[key] = TextCounter(sent.value)
        return pa.array([_counters[key](x.as_py() or "") for x in texts], pa.int64())

    return counted(text)


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens) of every row of ``docs``.

    A null or empty text has no bytes and no tokens. Rows that repeat an id, or
    have a null id, are counted each; other columns are not read.
    """
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count("text", tokenizer_file).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table, under the byte-level vocabulary of ``TOKENIZER_DIR``."""
    return with_token_counts(read_table(spark, folder, "documents"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
