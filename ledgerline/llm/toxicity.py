"""Toxicity scores, learned from confirmed toxic texts and unlabelled ones.

A text is described by which words it holds, and by their first four and six
bytes, so that an inflected form is known from its stem. Words are taken without
punctuation and hashed to ``COLUMNS`` columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.storage import read_table
from ledgerline.llm.unlabelled_learning import LinearModel, fold, judged, score, train_on_sample
from ledgerline.llm.words import NO_LETTER, text_blocks

COLUMNS = 1 << 18
#: Most toxic texts, and most unlabelled texts, that the model learns from.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 4_000, 8_000


def word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The distinct columns of each text, with value 1."""
    for block in text_blocks(texts, NO_LETTER):
        columns = np.concatenate([block.hashes, block.prefixes(4) ^ np.uint64(4), block.prefixes(6) ^ np.uint64(6)])
        entry = np.tile(block.text_of_word(), 3) * COLUMNS + (columns % np.uint64(COLUMNS)).astype(np.int64)
        entry = np.unique(entry)
        yield entry // COLUMNS + block.first, entry % COLUMNS, np.ones(len(entry))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> LinearModel:
    """A model from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``)."""
    return train_on_sample(docs, labels, "toxic", word_features, COLUMNS, TOXIC_SAMPLE, UNLABELLED_SAMPLE,
                           sparse=True)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one fold in five, marked ``held_out``, lends no labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_toxicity(docs, labels.where(fold(5) != 0))
    return judged(docs, word_features, model, fold(5) == 0)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns.

    Rows with a null id are judged like the others. Null and empty texts hold no
    toxic word and are kept.
    """
    return docs.where(score("text", word_features, train_toxicity(docs, labels)) < 0.5)
