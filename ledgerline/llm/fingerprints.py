"""Document fingerprints: bottom-k sketches of 5-word shingle hashes.

A sketch keeps the ``SIZE`` smallest distinct hashes of a text's shingles. Two
sketches estimate how alike their texts are, how much of one lies in the other,
and how many distinct shingles each has; sketches of parts merge into the sketch
of the whole.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table
from ledgerline.llm.words import shingles, text_blocks

#: Hashes kept; the standard error of a resemblance is below 1 / (2 * sqrt(SIZE)).
SIZE = 128


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """The sketch of each text: sorted hashes; none for a text without words."""
    made = []
    for block in text_blocks(texts):
        found, bounds = shingles(block)
        for i in range(block.texts()):
            own = found[bounds[i]:bounds[i + 1]]
            # Repeats may crowd the smallest hashes, so look further until enough differ.
            near = 4 * SIZE
            while True:
                some = np.unique(np.partition(own, near)[:near] if len(own) > near else own)
                if len(some) >= SIZE or near >= len(own):
                    break
                near *= 4
            made.append(some[:SIZE])
    return made


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two parts together, from the sketches of both."""
    return np.unique(np.concatenate([a, b]))[:SIZE]


def distinct_shingles(sketch: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    return float(len(sketch)) if len(sketch) < SIZE else (SIZE - 1) * 2.0**64 / float(sketch[-1])


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the two shingle sets; 1 for two empty ones."""
    union = merge(a, b)
    if not len(union):
        return 1.0
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True).sum() / len(union))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    if not len(a):
        return 1.0
    alike = resemblance(a, b)
    shared = alike / (1 + alike) * (distinct_shingles(a) + distinct_shingles(b))
    return min(1.0, shared / distinct_shingles(a))


def as_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8").astype(np.uint64)


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` of every row; a null text counts as empty, an empty one gives ``''``."""
    @F.arrow_udf("string")
    def made(texts: pa.Array) -> pa.Array:
        return pa.array([as_text(s) for s in sketches(texts)], pa.string())

    return docs.select(id_col, made(text_col).alias("fingerprint"))


def beside_next(docs: DataFrame, rows_per_part: int = 2_000) -> DataFrame:
    """``docs`` (``doc_id, text``) dealt so that each text lies beside the next in descending id order.

    Returns ``part, doc_id, text, guest``, each part in one partition and sorted.
    Parts are ranges of ids of about ``rows_per_part`` rows; each ends with a copy
    of the next part's first row, marked ``guest``, and the last with the first
    part's. Every text is shuffled once.
    """
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    parts = max(1, ids.count() // rows_per_part)
    bounds = ids.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = np.unique(np.array(bounds, np.int64))[::-1]

    @F.arrow_udf("int")
    def part_of(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(-bounds, -values.to_numpy(zero_copy_only=False), side="left"), pa.int32())

    placed = docs.where("doc_id IS NOT NULL").select(part_of("doc_id").alias("part"), "doc_id", "text")
    heads = placed.groupBy("part").agg(F.max("doc_id").alias("doc_id")).orderBy("part").collect()
    # One row for each part: the first id of the part, and the part before it.
    before = docs.sparkSession.createDataFrame(
        [(row.doc_id, heads[k - 1].part) for k, row in enumerate(heads)], "doc_id long, before int")
    placed = placed.join(F.broadcast(before), "doc_id", "left").withColumn("to", F.explode(F.when(
        F.col("before").isNull(), F.array(F.struct("part", F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct("part", F.lit(False).alias("guest")),
                F.struct(F.col("before").alias("part"), F.lit(True).alias("guest"))))))
    return placed.select("to.part", "doc_id", "text", "to.guest").repartition(max(1, len(heads)), "part") \
        .sortWithinPartitions("part", "guest", F.desc("doc_id"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare.

    The edit replaces the last third of a text's characters by the first as many
    of the next document's, in descending order of ids; the smallest id is
    followed by the largest. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``. Null texts count
    as empty. Ids are integers and occur once; rows with a null id have no place
    in the order and are left out.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, whose successor is in the next slice
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                own = list(zip(part["part"].to_pylist(), part["doc_id"].to_pylist(),
                               [t or "" for t in part["text"].to_pylist()], part["guest"].to_pylist(),
                               sketches(part["text"]), strict=True))
                rows = [held, *own] if held else own
                held = rows[-1]
                pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if a[0] == b[0] and not a[3]]
                edited = []
                for (_, _, text, _, _), (_, _, following, _, _) in pairs:
                    cut = len(text) // 3
                    edited.append(text[:len(text) - cut] + following[:cut])
                changed = sketches(pa.array(edited, pa.large_string()))
                yield pa.RecordBatch.from_pylist([{
                    "doc_id": a[1], "n_chars": len(a[2]), "edited_sha256": hashlib.sha256(e.encode()).hexdigest(),
                    "fingerprint": as_text(a[4]), "edited_fingerprint": as_text(c),
                    "near_edited": resemblance(a[4], c), "near_next": resemblance(a[4], b[4])}
                    for (a, b), e, c in zip(pairs, edited, changed, strict=True)], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return beside_next(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table and of its edited texts."""
    return compare_with_edits(read_table(spark, folder, "documents"))
