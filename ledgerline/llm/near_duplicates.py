"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian
pruning of their signatures, and exact confirmation on full shingle sets.

Two documents are linked when their sets of distinct 5-word shingles have a
Jaccard similarity of 0.75 or more. Links are transitive.

1. Every document gets a MinHash signature of ``BANDS`` x ``ROWS`` values. Equal
   shingle sets are folded into their smallest document at once.
2. Documents that agree on all rows of a band share a bucket. A pair at the
   threshold misses every bucket with a probability of 2.5e-7, nearer pairs
   with less.
3. Each bucket first compares its members with its smallest one only, which
   joins most groups of copies with a number of pairs that is linear in the
   bucket's size.
4. Buckets that still hold several components then compare the members of
   different components, inside tasks: blocks of bounded size meet pairwise, and
   only links that join two components leave the task.

In 3 and 4, signatures are compared batch by batch. A pair is dropped once the
posterior probability of a similarity of 0.75 or more falls below ``MISS``; every
survivor is decided by the exact intersection of the two sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.storage import read_table, saved
from ledgerline.llm.words import scramble, shingles, text_blocks

BANDS, ROWS = 40, 4
#: Signature values compared before each decision.
BATCH = 32
#: Chance, at each decision, of dropping a pair that is similar enough.
MISS = 1e-6
#: Documents and shingles of a block that a task compares with another block.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 2_000_000

_SIZE = BANDS * ROWS
_RANDOM = np.random.default_rng(75)
_TIMES = _RANDOM.integers(0, 2**32, _SIZE, dtype=np.uint32) | np.uint32(1)
_PLUS = _RANDOM.integers(0, 2**32, _SIZE, dtype=np.uint32)


def near_enough(shared: int, size_a: int, size_b: int) -> bool:
    """Whether sets of these sizes with ``shared`` common members are linked."""
    return 100 * shared >= 75 * (size_a + size_b - shared)


@cache
def least_matches() -> np.ndarray:
    """Fewest equal values, after each batch, that keep a pair.

    With a uniform prior, the posterior of the match rate after m of n equal
    values is proportional to p^m (1-p)^(n-m); one byte of each value is kept,
    so values of different shingles match once in 256.
    """
    p = (np.arange(20_000) + 0.5) / 20_000
    similar = p >= 0.75 + 0.25 / 256
    least = []
    for n in range(BATCH, _SIZE + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(p) + (n - m) * np.log1p(-p)
            weight = np.exp(log - log.max())
            if weight[similar].sum() >= MISS * weight.sum():
                break
        least.append(m)
    return np.array(least)


def maybe_similar(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Indexes of the signatures in ``many`` that batchwise comparison keeps."""
    left = np.arange(len(many))
    matches = np.zeros(len(many), np.int64)
    for k, least in enumerate(least_matches()):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (many[left, part] == (one[left, part] if one.ndim == 2 else one[part])).sum(1)
        keep = matches >= least
        left, matches = left[keep], matches[keep]
        if not len(left):
            break
    return left


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in text_blocks(texts):
        found, bounds = shingles(block)
        for i in range(block.texts()):
            yield np.unique(found[bounds[i]:bounds[i + 1]])


def _signature(found: np.ndarray) -> np.ndarray:
    low = np.full(_SIZE, 2**32 - 1, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 256):
        np.minimum(low, (short[k:k + 256, None] * _TIMES + _PLUS).min(0), out=low)
    return low


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        sizes, digests, bands, signatures = [], [], [], []
        for found in _sets(batch.column(1)):
            sizes.append(len(found))
            if not len(found):
                digests.append(None), bands.append(None), signatures.append(None)
                continue
            digests.append(np.array([found.sum(), scramble(found).sum()], np.uint64).tobytes())
            low = _signature(found)
            key = low.reshape(BANDS, ROWS).astype(np.uint64)
            mixed = band
            for row in range(ROWS):
                mixed = scramble(mixed ^ key[:, row])
            bands.append(mixed.view(np.int64))
            signatures.append((scramble(low.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
                              .tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            ["doc", "n_shingles", "digest", "bands", "signature"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([s.tobytes() for s in _sets(part.column(1))], pa.binary())],
                ["doc", "shingles"])


def _pruned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8)
                    .reshape(-1, _SIZE) for k in ("signature_a", "signature_b"))
        yield batch.select(["a", "b"]).take(pa.array(maybe_similar(one, two)))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            linked.append(near_enough(_shared(x, y), len(x), len(y)))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    both = np.sort(np.concatenate([x, y]), kind="stable")
    return int((both[1:] == both[:-1]).sum())


def _joined_in_block(group: pd.DataFrame) -> pd.DataFrame:
    """Links that join components, between two blocks of a bucket or within one."""
    group = group.sort_values("doc", ignore_index=True)
    docs, label = group["doc"].to_numpy(), group["component"].to_numpy().copy()
    signature = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(-1, _SIZE)
    bands = np.stack(group["bands"].to_numpy())
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
    size = np.array([len(x) for x in sets])
    second = (group["block"] == group["high"]).to_numpy()
    across = group["low"].iat[0] != group["high"].iat[0]
    here = int(group["band"].iat[0])
    links = []
    for i in range(len(docs)):
        if across and second[i]:
            continue
        others = np.flatnonzero(second) if across else np.arange(i + 1, len(docs))
        fits = (label[others] != label[i]) \
            & (100 * np.minimum(size[others], size[i]) >= 75 * np.maximum(size[others], size[i]))
        others = others[fits]
        others = others[maybe_similar(signature[i], signature[others])]
        # A pair that shares several bands is compared in the first of them.
        others = others[(bands[others] == bands[i]).argmax(1) == here] if len(others) else others
        for j in others:
            if label[i] != label[j] and near_enough(_shared(sets[i], sets[j]), size[i], size[j]):
                links.append((docs[i], docs[j]))
                label[label == label[j]] = label[i]
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's group of near duplicates.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles`` (size of its
    set), ``component_id`` (the smallest id it is linked to, directly or through
    others, itself included) and ``kept`` (whether it is that document).

    Null texts and texts without words have an empty set and are linked with
    nothing. A text of fewer than five words is one shingle. Rows that repeat
    an id share its group. A row with a null id has a null component and is
    kept. Ids are integers. Other columns are not read.
    """
    signed = saved(docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
                   .mapInArrow(_signed, "doc long, n_shingles long, digest binary, "
                                        "bands array<long>, signature binary"), "signatures")
    copies = signed.where("digest IS NOT NULL AND doc IS NOT NULL").groupBy("digest") \
        .agg(F.min("doc").alias("first"))
    copies = saved(copies, "copies")
    folded = signed.join(copies, [signed.digest == copies.digest, F.col("doc") == F.col("first")],
                         "left_semi").dropDuplicates(["doc"])
    folded = saved(folded.select("doc", "bands", "signature"), "distinct")

    # Buckets of at least two documents.
    entries = folded.select("doc", F.posexplode("bands").alias("band", "key"))
    buckets = entries.groupBy("key").agg(F.count("*").alias("members"), F.min("doc").alias("head")) \
        .where("members > 1")
    entries = saved(entries.join(buckets, "key"), "buckets")

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sets = texts.join(entries.select("doc").distinct(), "doc", "left_semi") \
        .mapInArrow(_shingled, "doc long, shingles binary").dropDuplicates(["doc"])
    sets = saved(sets, "shingles")

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("doc").alias(side),
                                            F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    pairs = entries.where("doc != head").select(F.col("head").alias("a"), F.col("doc").alias("b")).distinct()
    pairs = with_both(pairs, folded, "signature").mapInArrow(_pruned, "a long, b long")
    links = saved(with_both(pairs, sets, "shingles").mapInArrow(_confirmed, "a long, b long"), "head-links")
    groups = connected_components(links)

    # Buckets that hold more than one component still. Buckets with the same
    # members are compared once, in their first band.
    member = entries.where("members > 2").join(groups, F.col("doc") == F.col("node"), "left") \
        .select("key", "band", "doc", F.coalesce("component", "doc").alias("component"))
    member = member.join(sets.select("doc", (F.length("shingles") / 8).alias("size")), "doc")
    opened = member.groupBy("key", "band").agg(
        F.count("*").alias("members"), F.sum("size").alias("sizes"), F.sum(F.hash("doc")).alias("who"),
        F.sum(F.xxhash64("doc").cast("decimal(20,0)")).alias("who_too"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    opened = opened.groupBy("members", "who", "who_too").agg(
        F.min_by(F.struct("key", "band", "sizes"), "band").alias("bucket")) \
        .select("bucket.key", F.ceil(F.greatest(F.col("members") / BLOCK_ROWS,
                                                F.col("bucket.sizes") / BLOCK_SHINGLES)).alias("blocks"))
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).alias("block")
    blocks = member.join(opened, "key").select("*", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("key", "band", "doc", "component", "block", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"))
    more = blocks.join(folded, "doc").join(sets, "doc").groupBy("key", "low", "high") \
        .applyInPandas(_joined_in_block, "a long, b long")
    groups = connected_components(links.union(more))

    firsts = copies.join(groups, F.col("first") == F.col("node"), "left") \
        .select("digest", F.coalesce("component", "first").alias("component"))
    return signed.select("doc", "n_shingles", "digest").join(firsts, "digest", "left").select(
        F.col("doc").alias(id_col), "n_shingles",
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"),
        F.coalesce(F.col("doc") == F.coalesce("component", "doc"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, one document of each near-duplicate group, with all its columns.

    Of rows that repeat an id one stays; rows with a null id all stay.
    """
    kept = near_duplicate_groups(docs.select("doc_id", "text")).where("kept AND doc_id IS NOT NULL")
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return unique.join(kept.select("doc_id").distinct(), "doc_id", "left_semi") \
        .select(docs.columns).union(docs.where("doc_id IS NULL"))
