"""Text classifiers learned from trusted positives and unlabelled texts.

The learner minimises the non-negative unbiased risk

    prior * E_pos[loss(f)] + max(0, E_unl[loss(-f)] - prior * E_pos[loss(-f)])

with logistic loss and a linear model over sparse features. No negative example
is needed: the share of positives hidden among the unlabelled texts is taken off
by the class prior, and the bound at zero keeps the model from fitting them as
negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved

#: L1 penalty of a sparse model, for one trusted text; it falls with their number.
PENALTY = 0.05


class Sparse(NamedTuple):
    """Rows of (column, value): row i holds entries ``bounds[i]:bounds[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.columns] * self.values)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def non_negative_risk(scores: np.ndarray, positive: np.ndarray, prior: float) -> float:
    """The risk above, for scores of positives and of unlabelled rows."""
    pos, unl = scores[positive], scores[~positive]
    negative = np.logaddexp(0, unl).mean() - prior * np.logaddexp(0, pos).mean()
    return float(prior * np.logaddexp(0, -pos).mean() + max(0.0, negative))


def learn(rows: Sparse, positive: np.ndarray, prior: float, size: int, steps: int = 300,
          rate: float = 0.1, decay: float = 1e-4, sparse: float = 0.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of the linear model, by full-batch Adam steps.

    ``positive`` marks the trusted rows; all others are unlabelled. When the
    estimated risk of the negatives falls below zero, the step goes back on that
    part instead of on. ``sparse`` is the L1 penalty, which sets the weights of
    uninformative columns to zero. Without positives, or without unlabelled
    rows, the model gives everything the score of the prior.
    """
    weights = np.zeros(size + 1)
    weights[size] = np.log(prior / (1 - prior))
    if not positive.any() or positive.all():
        return weights[:size], float(weights[size])
    n_pos, n_unl = positive.sum(), (~positive).sum()
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    row_of = np.repeat(np.arange(len(positive)), np.diff(rows.bounds))
    for step in range(1, steps + 1):
        score = rows.dot(weights[:size]) + weights[size]
        up = sigmoid(score)
        negative = np.logaddexp(0, score[~positive]).mean() - prior * np.logaddexp(0, score[positive]).mean()
        slope = np.where(positive, -prior * up / n_pos, up / n_unl)
        slope = slope + np.where(positive, -prior * (1 - up) / n_pos, 0) if negative >= 0 else -slope
        gradient = np.empty(size + 1)
        gradient[:size] = np.bincount(rows.columns, rows.values * slope[row_of], size)
        gradient[:size] += decay * weights[:size]
        gradient[size] = slope.sum()
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        pace = rate / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights -= pace * first / (1 - 0.9**step)
        if sparse:
            weights[:size] = np.sign(weights[:size]) * np.maximum(0, np.abs(weights[:size])
                                                                  - sparse * pace[:size])
    return weights[:size], float(weights[size])


def boundary(scores: np.ndarray, positive: np.ndarray, prior: float) -> float:
    """The score that parts the two classes; without two scores, the one that gives all the prior.

    The non-negative risk with errors in place of losses is nearly flat where
    the classes lie apart. Of all cuts within one standard error of its
    minimum, the middle of the widest gap between scores is taken.
    """
    pos, unl = np.sort(scores[positive]), np.sort(scores[~positive])
    cuts = np.unique(scores)
    if not len(pos) or not len(unl) or len(cuts) < 2:
        return float(np.log(1 - prior) - np.log(prior))
    cuts, gaps = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts)
    missed = np.searchsorted(pos, cuts) / len(pos)
    called = 1 - np.searchsorted(unl, cuts) / len(unl)
    risk = prior * missed + np.maximum(0, called - prior * (1 - missed))
    near = risk <= risk.min() + np.sqrt(prior * (1 - prior) / len(unl))
    return float(cuts[near][np.argmax(gaps[near])])


class LinearModel(NamedTuple):
    """Weights per feature column, and the intercept."""

    weights: np.ndarray
    intercept: float


#: Features of texts: for an array of texts, yields (row, column, value) arrays.
Features = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def telling_columns(rows: DataFrame, n_pos: int, n_unl: int) -> np.ndarray:
    """Columns that positives have clearly more often than unlabelled texts."""
    share = (F.count("*") - F.sum(F.col("positive").cast("long")) + 0.5) / (n_unl + 1)
    seen = rows.select("positive", F.explode("columns").alias("column")).groupBy("column").agg(
        F.sum(F.col("positive").cast("long")).alias("seen"), share.alias("usual"))
    clear = F.col("seen") / n_pos - F.col("usual") > 3 * F.sqrt(F.col("usual") * (1 - F.col("usual")) / n_pos)
    return seen.where((F.col("seen") >= 2) & clear).select("column").toArrow()["column"].to_numpy()


def train_on_sample(docs: DataFrame, labels: DataFrame, label: str, features: Features, size: int,
                    positives: int, unlabelled: int, sparse: bool = False) -> LinearModel:
    """Learn from at most ``positives`` texts that ``labels`` marks 1 and ``unlabelled`` others.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id`` and ``label``, 0 or 1,
    from which the class prior is taken. Both samples are those with the
    smallest hash of their id, so a run repeats exactly and only the sample, as
    feature columns, reaches the driver. ``sparse`` is for wide hashed features of
    value 1 that speak for label 1 only: Spark finds the few columns that tell
    anything, only those are fetched, and their weights are positive.
    Without any labels, a sparse model finds nothing and the other gives all texts
    a score of 0.5.
    """
    share = labels.agg(F.avg(F.col(label).cast("double"))).first()[0]
    if share is None:
        share = 0.0 if sparse else 0.5
    prior = min(max(share, 1e-3), 1 - 1e-3)
    order = [F.xxhash64("doc_id"), "doc_id"]
    trusted = labels.where(F.col(label) == 1).select("doc_id").distinct().orderBy(*order).limit(positives)
    rest = docs.where("doc_id IS NOT NULL").select("doc_id").orderBy(*order).limit(unlabelled)
    sample = trusted.withColumn("positive", F.lit(True)).union(rest.withColumn("positive", F.lit(False)))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[[], []] for _ in range(len(batch))]
            for row, column, value in features(batch.column(2)):
                for at in np.split(np.arange(len(row)), np.flatnonzero(np.diff(row)) + 1):
                    if len(at):
                        rows[row[at[0]]] = [column[at], [] if sparse else value[at]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float32()))],
                ["doc_id", "positive", "columns", "values"])

    # At most ``positives + unlabelled`` ids are broadcast.
    found = docs.join(F.broadcast(sample), "doc_id").select("doc_id", "positive", "text").mapInArrow(
        described, "doc_id long, positive boolean, columns array<int>, values array<float>")
    if not sparse:
        rows, positive = _fetched(found)
        weights, _ = learn(rows, positive, prior, size, steps=600)
        return LinearModel(weights, -boundary(rows.dot(weights), positive, prior))

    found = saved(found, "features")
    counts = {r.positive: r["count"] for r in found.groupBy("positive").count().collect()}
    n_pos = max(1, counts.get(True, 0))
    kept = np.sort(telling_columns(found, n_pos, max(1, counts.get(False, 0))))

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.intersect1d(x.values.to_numpy(), kept) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(columns, pa.list_(pa.int32())),
                                              batch.column(3)], batch.schema.names)

    rows, positive = _fetched(found.mapInArrow(telling, found.schema))
    weights, _ = learn(rows, positive, prior, size, steps=200, sparse=PENALTY / n_pos)
    weights = np.maximum(weights, 0)
    return LinearModel(weights, -boundary(rows.dot(weights), positive, prior))


def _fetched(found: DataFrame) -> tuple[Sparse, np.ndarray]:
    """The described texts of a sample, and which of them are positive; values left out are 1."""
    table = found.toArrow().sort_by([("doc_id", "ascending"), ("positive", "ascending")])
    lists = table["columns"].combine_chunks()
    columns, values = lists.flatten().to_numpy(), table["values"].combine_chunks().flatten().to_numpy()
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
    return Sparse(columns.astype(np.int64), values.astype(np.float64) if len(values) else np.ones(len(columns)),
                  bounds), table["positive"].to_numpy().astype(bool)


def score(text: Column | str, features: Features, model: LinearModel) -> Column:
    """The chance of label 1 for a text column; null counts as empty."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        total = np.full(len(texts), model.intercept)
        for row, column, value in features(texts):
            total += np.bincount(row, value * model.weights[column], len(texts))
        return pa.array(sigmoid(total))

    return scored(text)


def fold(of: int) -> Column:
    """The fold of a document, 0 to ``of - 1``: crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def judged(docs: DataFrame, features: Features, model: LinearModel, held_out: Column) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row; predicted is 1 from a score of 0.5."""
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       score("text", features, model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
