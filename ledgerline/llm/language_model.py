"""Log probability of texts under a hashed maximum-entropy language model.

The most frequent tokens, which make up ``SHARE`` of the corpus, are symbols of
their own; all others share one symbol, below which their smoothed counts decide.
A symbol's probability is the product of the choices on its way down a Huffman
tree with ``BRANCHES`` branches at each node, so its cost follows the entropy of the
tokens, not their number. Each choice is a softmax over features of the text so far:
the last symbol, the last frequent symbol before it (a skip feature, which passes
over rare words), and the two together. Feature weights lie in a hashed table.
Symbols, tree and table grow with the corpus.

Training goes over all training texts once, in ``ROUNDS`` rounds. In a round every
task takes gradient steps on its own part of the texts from the shared weights,
and the results are averaged slice by slice, each row of the table by how often a
task has met it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table, saved
from ledgerline.llm.unlabelled_learning import fold
from ledgerline.llm.words import scramble, text_blocks

#: Share of all tokens that are symbols of their own.
SHARE = 0.8
BRANCHES = 16
RARE = 0
#: Rows of the weight table for each symbol, and in all, at least.
ROWS, LEAST_ROWS = 4, 1 << 16
#: Rows of the table that are averaged together.
SLICE = 1 << 14
ROUNDS, STEP, STEP_TOKENS = 2, 0.5, 8192
#: Most frequent tokens whose counts go to every task, unless more are symbols; those of others are joined.
FREQUENT = 1 << 18
#: The token after the last word of each text.
END = np.uint64(0xE0D)


class Lookup:
    """Positions of 64-bit hashes in a sorted array, by their upper bits."""

    BITS = 20

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(0))
        upper = (hashes[self.order] >> np.uint64(64 - self.BITS)).astype(np.int64)
        self.starts = np.searchsorted(upper, np.arange(1 << self.BITS)).astype(np.int32)
        self.most = int(np.bincount(upper).max()) if len(upper) else 0

    def find(self, asked: np.ndarray) -> np.ndarray:
        """Place of each hash in the array as it was given, or -1."""
        start = self.starts[(asked >> np.uint64(64 - self.BITS)).astype(np.int64)]
        found = np.full(len(asked), -1)
        for step in range(self.most):
            at = np.minimum(start + step, len(self.hashes) - 1)
            hit = np.flatnonzero((self.hashes[at] == asked) & (at < len(self.order)))
            found[hit] = self.order[at[hit]]
        return found


class Tokens(NamedTuple):
    """Tokens of consecutive texts, each text closed by ``END``."""

    first: int
    hashes: np.ndarray
    #: For each token, its text's place in the block.
    text: np.ndarray


def tokens_of(texts: pa.Array) -> Iterator[Tokens]:
    for block in text_blocks(texts):
        yield Tokens(block.first, np.insert(block.hashes, block.bounds[1:], END),
                     np.insert(block.text_of_word(), block.bounds[1:], np.arange(block.texts())))


def contexts(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol before each token, and the last frequent one before that; -1 if none."""
    place = np.arange(len(symbols))
    starts = np.searchsorted(text, text)
    last = np.where(place > starts, np.roll(symbols, 1), -1)
    frequent = np.maximum.accumulate(np.where(symbols != RARE, place, -1))
    before = np.where(place >= 2, frequent[np.maximum(place - 2, 0)], -1)
    return last, np.where(before >= starts, symbols[before], -1)


class Tree(NamedTuple):
    """Ways from each symbol up to the root: one line per step, one column per symbol."""

    #: The node of each choice, or -1 above the root.
    nodes: np.ndarray
    #: The branch taken there.
    branches: np.ndarray


def huffman(counts: np.ndarray) -> Tree:
    """The tree of least mean depth; symbols without tokens fill up its nodes."""
    size = len(counts) + -(len(counts) - 1) % (BRANCHES - 1) if len(counts) > 1 else BRANCHES
    heap = [(int(n), k) for k, n in enumerate(counts)] + [(0, k) for k in range(len(counts), size)]
    heapq.heapify(heap)
    parent, branch = np.full(2 * size, -1), np.zeros(2 * size, np.int64)
    made = size
    while len(heap) > 1:
        least = [heapq.heappop(heap) for _ in range(BRANCHES)]
        below = [k for _, k in least]
        parent[below], branch[below] = made, np.arange(BRANCHES)
        heapq.heappush(heap, (sum(n for n, _ in least), made))
        made += 1
    at, nodes, branches = np.arange(size), [], []
    while (parent[at] >= 0).any():
        nodes.append(np.where(parent[at] >= 0, parent[at] - size, -1))
        branches.append(branch[at])
        at = np.where(parent[at] >= 0, parent[at], at)
    return Tree(np.array(nodes, np.int32), np.array(branches, np.int8))


class Model:
    """Weights of all choices of a tree, as one hashed table of ``BRANCHES`` columns."""

    def __init__(self, tree: Tree, weights: np.ndarray | None = None):
        self.tree = tree
        rows = max(LEAST_ROWS, 1 << (ROWS * tree.nodes.shape[1] - 1).bit_length())
        self.weights = np.zeros((rows, BRANCHES), np.float32) if weights is None else weights
        self.steps = np.full((rows, 1), 1e-2, np.float32)
        #: How often each row was part of a gradient step.
        self.met = np.zeros((rows, 1), np.float32)

    def run(self, symbols: np.ndarray, last: np.ndarray, skip: np.ndarray, learn: bool) -> np.ndarray:
        """Log probability of each symbol; with ``learn``, then a gradient step on them."""
        size = self.tree.nodes.shape[1] + 1
        seen = np.stack([np.zeros_like(last), last + 1, skip + 1, (last + 1) * size + skip + 1]).astype(np.uint64)
        seen = scramble(seen * np.uint64(4) + np.arange(4, dtype=np.uint64)[:, None])
        total = np.zeros(len(symbols), np.float32)
        some = np.arange(len(symbols))
        for nodes, branches in zip(*self.tree, strict=True):
            some = some[nodes[symbols[some]] >= 0]
            own = symbols[some]
            total[some] += self._choice(seen[:, some], nodes[own], branches[own], learn)
        return total

    def _choice(self, seen: np.ndarray, node: np.ndarray, target: np.ndarray, learn: bool) -> np.ndarray:
        mixed = (seen + node.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        rows = (mixed >> np.uint64(65 - len(self.weights).bit_length())).astype(np.int64)
        logits = self.weights.take(rows[0], 0)
        for row in rows[1:]:
            logits += self.weights.take(row, 0)
        np.minimum(logits, 60, out=logits)  # keeps the sum of exponentials finite
        place = np.arange(len(target))
        chosen = logits[place, target]
        np.exp(logits, out=logits)
        sums = logits @ np.ones(BRANCHES, np.float32)
        if learn and len(target):
            logits /= -sums[:, None]
            logits[place, target] += 1
            self._step(rows.ravel(), logits)
        return chosen - np.log(sums)

    def _step(self, rows: np.ndarray, slope: np.ndarray) -> None:
        # One sort of row and place together.
        ordered = np.sort(rows << 32 | np.arange(len(rows)) % len(slope))
        slope, ordered = slope.take(ordered & 0xFFFFFFFF, 0), ordered >> 32
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        at, times = ordered[starts], np.diff(np.append(starts, len(ordered)))[:, None].astype(np.float32)
        # Complex numbers add two columns at a time.
        sums = np.add.reduceat(slope.view(np.complex64), starts, axis=0).view(np.float32) / np.sqrt(times)
        self.met[at] += times
        steps = self.steps.take(at, 0) + np.einsum("ij,ij->i", sums, sums)[:, None] / BRANCHES
        self.steps[at] = steps
        sums *= STEP / np.sqrt(steps)
        sums += self.weights.take(at, 0)
        whole = np.dtype((np.void, 4 * BRANCHES))  # copies a row at a time
        self.weights.view(whole)[at, 0] = sums.view(whole)[:, 0]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token counts of a task's texts, summed over a few million tokens at a time."""
    held: list[np.ndarray] = []

    def summed() -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

    for batch in batches:
        for block in tokens_of(batch.column(0)):
            held.append(block.hashes)
            if sum(map(len, held)) > 4_000_000:
                yield summed()
    if held:
        yield summed()


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token, n``: how often each token (its hash) occurs in the first column."""
    return texts.mapInArrow(_counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def symbols_for(counts: DataFrame, tokens: int) -> int:
    """How many of the most frequent tokens make up ``SHARE`` of all."""
    # One row for each count that occurs.
    sizes = counts.groupBy("n").agg(F.count("*").alias("types")).orderBy(F.desc("n")).toArrow()
    left, found = SHARE * tokens, 0
    for n, types in zip(sizes["n"].to_pylist(), sizes["types"].to_pylist(), strict=True):
        some = min(types, int(np.ceil(left / n)))
        left, found = left - some * n, found + some
        if left <= 0:
            break
    return found


def _averaged(parts: pa.Table) -> pa.Table:
    """Mean weights of one slice of the table over all tasks, by how often each met a row."""
    total, times = np.float32(0), np.float32(0)
    for weights, met in zip(parts["weights"], parts["met"], strict=True):
        met = np.frombuffer(met.as_buffer(), np.float32)[:, None]
        total = total + np.frombuffer(weights.as_buffer(), np.float16).reshape(-1, BRANCHES) * met
        times = times + met
    mean = total / np.maximum(times, 1)
    return pa.table([parts["first"][:1], pa.array([mean.tobytes()], pa.binary()), pa.array([times.tobytes()], pa.binary())],
                    ["first", "weights", "met"])


def train(texts: DataFrame, symbols: np.ndarray, tree: Tree) -> np.ndarray:
    """Model weights from ``text, round``; ``symbols`` are the frequent tokens, from symbol 1 on."""
    weights = Model(tree).weights
    context = texts.sparkSession.sparkContext
    for number in range(ROUNDS):
        sent = context.broadcast((weights, symbols, tree))

        def learned(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            weights, symbols, tree = sent.value
            model, lookup = Model(tree, weights.copy()), Lookup(symbols)
            for batch in batches:
                for block in tokens_of(batch.column(0)):
                    symbol = lookup.find(block.hashes) + 1
                    last, skip = contexts(symbol, block.text)
                    for at in range(0, len(symbol), STEP_TOKENS):
                        part = slice(at, at + STEP_TOKENS)
                        model.run(symbol[part], last[part], skip[part], learn=True)
            for at in range(0, len(weights) if model.met.any() else 0, SLICE):
                part = slice(at, at + SLICE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at]), pa.array([model.weights[part].astype(np.float16).tobytes()], pa.binary()),
                     pa.array([model.met[part].tobytes()], pa.binary())], ["first", "weights", "met"])

        parts = texts.where(F.col("round") == number).select("text") \
            .mapInArrow(learned, "first long, weights binary, met binary")
        means = parts.groupBy("first").applyInArrow(_averaged, parts.schema).toArrow()
        weights = weights.copy()
        for first, mean, met in zip(*(means[c].to_pylist() for c in ("first", "weights", "met")), strict=True):
            known = np.flatnonzero(np.frombuffer(met, np.float32))
            weights[first + known] = np.frombuffer(mean, np.float32).reshape(-1, BRANCHES)[known]
        sent.unpersist()
    return weights


def score_texts(docs: DataFrame, held_out: int = 1, folds: int = 5) -> DataFrame:
    """Log10 probability of every text, by the model and by single token counts.

    ``docs`` has ``doc_id, text``. Training takes the documents of all folds but
    ``held_out``. Returns, for each row, ``doc_id, held_out, n_tokens, n_known``
    (tokens seen in training), ``train_tokens, base_score, score``. Null texts
    count as empty: their one token is the end. Rows with a null id are scored but
    not trained on. Without training texts, every token is unseen.
    """
    spark = docs.sparkSession
    kept = docs.select("text", F.floor(fold(folds * ROUNDS) / folds).cast("int").alias("round"),
                       fold(folds).alias("fold")).where(F.col("fold") != held_out)
    counts = saved(count_tokens(kept.select("text")), "token-counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = symbols_for(counts, tokens)
    top = counts.orderBy(F.desc("n"), "token").limit(max(FREQUENT, size)).toArrow()
    frequent = top["token"].to_numpy().view(np.uint64)
    number = top["n"].to_numpy()
    rare = tokens - int(number[:size].sum())
    tree = huffman(np.append(rare, number[:size]))
    weights = train(kept.select("text", "round"), frequent[:size], tree)

    whole = np.log(tokens + 0.5 * (types + 1))
    below = np.log(rare + 0.5 * (types - size + 1))
    sent = spark.sparkContext.broadcast((weights, tree, frequent, np.log(number + 0.5)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, tree, frequent, weight = sent.value
        model, lookup = Model(tree, weights), Lookup(frequent)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in tokens_of(batch.column(1)):
                texts = int(block.text[-1]) + 1
                place = lookup.find(block.hashes)
                symbol = np.where(place < size, place + 1, RARE)
                last, skip = contexts(symbol, block.text)
                of_symbol = np.concatenate([model.run(symbol[k:k + STEP_TOKENS], last[k:k + STEP_TOKENS],
                                                      skip[k:k + STEP_TOKENS], learn=False)
                                            for k in range(0, len(symbol), STEP_TOKENS)]).astype(np.float64)
                of_count = np.where(place >= 0, weight[place] if len(weight) else 0.0, 0.0)
                is_rare = symbol == RARE

                def total(values: np.ndarray, block=block, texts=texts) -> pa.Array:
                    return pa.array(np.bincount(block.text, values, texts))

                asked = np.flatnonzero(place < 0)
                bounds = np.searchsorted(block.text[asked], np.arange(texts + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(texts) + row), batch.column(0).slice(block.first, texts),
                     pa.array(np.bincount(block.text, minlength=texts)),
                     pa.array(np.bincount(block.text[place >= 0], minlength=texts)),
                     total(of_count - whole), total(of_symbol + is_rare * (of_count - below)),
                     pa.ListArray.from_arrays(bounds, pa.array(block.hashes[asked].view(np.int64)))],
                    ["row", "doc_id", "n_tokens", "known", "base", "score", "others"])
                row += texts

    rows = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "row long, doc_id long, n_tokens long, known long, base double, score double, others array<long>"),
        "text-scores")
    # Tokens beyond the frequent ones: their counts, from the table of all counts.
    others = rows.select("row", F.explode("others").alias("token")).join(counts, "token", "left") \
        .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"))
    rest, tenth = F.coalesce("rest", F.lit(0.0)), float(np.log(10))
    return rows.drop("others").join(others, "row", "left").select(
        "doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        ((F.col("base") + rest) / tenth).alias("base_score"), ((F.col("score") + rest) / tenth).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text of the ``documents`` table."""
    return score_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
