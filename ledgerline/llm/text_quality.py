"""Quality scores, learned from trusted good texts and unlabelled web text.

A text is described by how its bytes are spread over classes (small letters,
capitals, digits, letters outside ASCII, and each punctuation mark by itself)
and by how many of its words stand among the few words before them too. So a text
of a few words over and over is known whatever the words and its punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.storage import read_table
from ledgerline.llm.unlabelled_learning import LinearModel, fold, judged, score, train_on_sample
from ledgerline.llm.words import NO_LETTER, text_blocks

#: Class of each byte: small letters and white space share class 0.
_CLASS = np.zeros(256, np.int64)
_CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 1, 2, 3
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS[_MARKS] = 4 + np.arange(len(_MARKS))
REPEATED = 4 + len(_MARKS)
#: How many words back a repeated word is looked for.
REACH = 8
COLUMNS = REPEATED + 1
#: Most good texts, and most unlabelled texts, that the model learns from.
GOOD_SAMPLE, UNLABELLED_SAMPLE = 8_000, 16_000


def shape_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Square root of each class's share of a text's bytes, and of its repeated words."""
    for block in text_blocks(texts, NO_LETTER):
        size = np.diff(block.offsets)
        row = np.repeat(np.arange(block.texts()), size)
        counts = np.bincount(row * COLUMNS + _CLASS[block.data], minlength=block.texts() * COLUMNS) \
            .reshape(-1, COLUMNS) / np.maximum(size, 1)[:, None]
        counts[:, 0] = 0
        word = block.text_of_word()
        same = np.zeros(len(word), bool)
        for back in range(1, REACH + 1):
            same[back:] |= (block.hashes[back:] == block.hashes[:-back]) & (word[back:] == word[:-back])
        counts[:, REPEATED] = np.bincount(word[same], minlength=block.texts()) \
            / np.maximum(np.diff(block.bounds), 1)
        rows, columns = np.nonzero(counts)
        yield rows + block.first, columns, np.sqrt(counts[rows, columns])


def train_quality(docs: DataFrame, labels: DataFrame) -> LinearModel:
    """A model from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``)."""
    return train_on_sample(docs, labels, "quality", shape_features, COLUMNS, GOOD_SAMPLE, UNLABELLED_SAMPLE)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one fold in three, marked ``held_out``, lends no labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_quality(docs, labels.where(fold(3) != 1))
    return judged(docs, shape_features, model, fold(3) == 1)


def only_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, with all their columns.

    Null and empty texts show no sign of low quality and score like clean text.
    """
    return docs.where(score("text", shape_features, train_quality(docs, labels)) >= 0.5)
