"""Alignment of two tokenizers' tokens over the same texts.

Side A is a byte-level BPE vocabulary, side B a sentencepiece model, which puts a
blank before each text; A encodes the text with that blank, so both cover the same
bytes. Texts are taken in slices of about ``SLICE`` characters. In each slice,
``pandas.merge_asof``, keyed by document, finds for every token start the other
side's token that covers it. Both directions together give all overlaps. Overlaps
with equal ends are links; each link also ends a group, the shortest run of tokens
that covers the same bytes on both sides.

How often a pair of ids is linked in the whole corpus is summed per slice before
it is shuffled, so frequent pairs arrive as one row a slice, and the sums come
back to the documents one slice at a time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table, saved
from ledgerline.llm.token_counts import WORDS, byte_letters

#: Characters of text aligned at once; a longer text is a slice of its own.
SLICE = 1_500_000


class ByteLevel:
    """Encoder of a byte-level BPE vocabulary; strings of special tokens are plain text."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        model, letters = json.loads(tokenizer_json)["model"], byte_letters()
        ids, merges = model["vocab"], model["merges"]
        made = [ids[a + b] for a, b in merges]
        if made != sorted(made):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self.bytes_of = {i: bytes(letters[x] for x in token) for token, i in ids.items()}
        self.encode = tiktoken.Encoding("byte-level", pat_str=WORDS, special_tokens={},
                                        mergeable_ranks={b: i for i, b in self.bytes_of.items()}).encode_ordinary


class Pieces:
    """Encoder of a sentencepiece model; a blank counts as one byte, a byte piece as its byte."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        found = SentencePieceProcessor(model_proto=model)
        self.encode = lambda text: found.encode(text, num_threads=1)
        self.bytes_of = {i: bytes([int(found.id_to_piece(i)[3:-1], 16)]) if found.is_byte(i)
                         else found.id_to_piece(i).replace("▁", " ").encode()
                         for i in range(found.get_piece_size())}


class Side:
    """One side's tokens of a slice: document, byte range and id of each."""

    def __init__(self, tokens: list[list[int]], bytes_of: dict[int, bytes]):
        size = np.zeros(max(bytes_of) + 1, np.int64)
        size[list(bytes_of)] = [len(b) for b in bytes_of.values()]
        self.count = np.array([len(t) for t in tokens], np.int64)
        self.ids = np.fromiter((i for t in tokens for i in t), np.int64, int(self.count.sum()))
        self.ends = np.cumsum(size[self.ids])  # bytes of the slice, its documents laid end to end
        self.frame = pd.DataFrame({"doc": np.repeat(np.arange(len(tokens)), self.count),
                                   "start": self.ends - size[self.ids], "at": np.arange(len(self.ids))})


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens of A and B that share a byte."""
    found = []
    for one, other in ((a, b), (b, a)):
        covered = pd.merge_asof(one.frame, other.frame.assign(began=other.frame["start"]), on="start", by="doc",
                                suffixes=("", "_other"))
        found.append((covered["at"].to_numpy(), covered["at_other"].to_numpy(),
                      (covered["began"] < covered["start"]).to_numpy()))
    (x, y, _), (v, u, later) = found
    return np.concatenate([x, u[later]]), np.concatenate([y, v[later]])  # tokens that start together count once


def grouped_text(a: Side, b: Side, a_last: np.ndarray, b_last: np.ndarray) -> tuple[bytes, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3;`` for all groups of a slice, and where each document starts in it.

    ``a_last`` and ``b_last`` mark the last token of each group.
    """
    group_a = np.cumsum(a_last) - a_last
    group_b = np.cumsum(b_last) - b_last
    a_to, b_to = np.flatnonzero(a_last) + 1, np.concatenate([[0], np.flatnonzero(b_last) + 1])
    place_a = np.arange(len(a.ids)) + b_to[group_a]  # behind the B tokens of earlier groups
    place_b = np.arange(len(b.ids)) + a_to[group_b]  # and behind the A tokens of their own
    ids, mark = np.zeros(len(a.ids) + len(b.ids), np.int64), np.full(len(a.ids) + len(b.ids), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a.ids, b.ids
    mark[place_a[a_last]], mark[place_b[b_last]] = ord("|"), ord(";")
    digits = 1 + sum((ids >= 10**k).astype(np.int64) for k in range(1, len(str(ids.max(initial=0)))))
    ends = np.cumsum(digits + 1)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    out[ends - 1] = mark
    for k in range(int(digits.max(initial=0))):
        have = digits > k
        out[ends[have] - 2 - k] = ord("0") + ids[have] // 10**k % 10
    return out.tobytes(), np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(a.count + b.count)])]


_encoders: dict[int, tuple[ByteLevel, Pieces]] = {}


def aligned(docs: DataFrame, tokenizer_file: str, piece_model_file: str) -> DataFrame:
    """Tokens of both sides of every row of ``docs`` (``doc_id, text``), cut into groups.

    Returns ``doc_id``; ``n_a, n_b`` (tokens); ``groups``, the ids as
    ``a1,a2|b1;a3|b2,b3``; ``links``, a_id * 2**32 + b_id of all tokens that end
    together; ``slice``, which names the row's slice; and ``slice_links``, on a
    slice's first row only, its distinct links and their number.

    A null or empty text has no tokens, nor has one that either side does not give
    back byte for byte. Rows that repeat an id, or have a null id, are aligned
    each; other columns are not read. Both files are read where the job is started.
    """
    with open(tokenizer_file, encoding="utf-8") as text, open(piece_model_file, "rb") as model:
        sent = docs.sparkSession.sparkContext.broadcast((text.read(), model.read()))

    def taken(ids: pa.Array, texts: list[str], name: int) -> pa.RecordBatch:
        key = hash(sent.value)
        if key not in _encoders:
            _encoders[key] = ByteLevel(sent.value[0]), Pieces(sent.value[1])
        level, pieces = _encoders[key]
        tokens: tuple[list[list[int]], list[list[int]]] = ([], [])
        for text in texts:
            a, b = (level.encode(" " + text), pieces.encode(text)) if text else ([], [])
            whole = b" " + text.encode()
            same = all(b"".join(map(side.bytes_of.__getitem__, x)) == whole for side, x in ((level, a), (pieces, b)))
            tokens[0].append(a if same else [])
            tokens[1].append(b if same else [])
        a, b = Side(tokens[0], level.bytes_of), Side(tokens[1], pieces.bytes_of)
        x, y = overlaps(a, b)
        together = a.ends[x] == b.ends[y]
        a_last, b_last = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
        a_last[x[together]] = b_last[y[together]] = True
        links = (a.ids[a_last] << 32) + b.ids[b_last]
        groups, starts = grouped_text(a, b, a_last, b_last)
        ends = np.concatenate([[0], np.cumsum(a_last)])[np.concatenate([[0], np.cumsum(a.count)])]
        pairs, counts = np.unique(links, return_counts=True)
        rest = [None] * (len(texts) - 1)
        return pa.RecordBatch.from_pydict({
            "doc_id": ids, "n_a": a.count, "n_b": b.count,
            "groups": pa.array([groups[i:max(i, j - 1)].decode() for i, j in zip(starts, starts[1:], strict=False)],
                               pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(links)),
            "slice": pa.array([name] * len(texts), pa.int64()),
            "slice_links": pa.array([[{"link": p, "n": n} for p, n in zip(pairs.tolist(), counts.tolist(), strict=True)],
                                     *rest], pa.list_(pa.struct({"link": pa.int64(), "n": pa.int64()})))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            first, held = 0, 0
            for at, text in enumerate(texts):
                if held and held + len(text) > SLICE:
                    yield taken(batch.column(0)[first:at], texts[first:at], name)
                    first, held, name = at, 0, name + 1
                held += len(text)
            if texts:
                yield taken(batch.column(0)[first:], texts[first:], name)
                name += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, groups string, links array<long>, slice long, "
             "slice_links array<struct<link: long, n: long>>")


def link_support(docs: DataFrame) -> DataFrame:
    """How the corpus backs each row's links: ``doc_id, n_best, count_sum``, and the other columns of ``docs``.

    ``docs`` holds ``links, slice, slice_links`` of `aligned`, from a written
    table. A link's count is how often its pair of ids is linked in all rows;
    ``count_sum`` adds the counts of a row's links, and ``n_best`` are those whose
    count is the highest of their B id, ties included. The three columns are left out.
    """
    of_slice = docs.select("slice", F.inline("slice_links"))
    counts = of_slice.groupBy("link").agg(F.sum("n").alias("total")).withColumn("b", F.expr("link & 4294967295"))
    best = counts.groupBy("b").agg(F.max("total").alias("most"))
    known = counts.join(best, "b").select("link", "total", (F.col("total") == F.col("most")).alias("best"))
    known = of_slice.select(F.col("slice").alias("of_slice"), "link").join(known, "link")
    kept = [c for c in docs.columns if c not in ("links", "slice", "slice_links")]

    def backed(rows: pa.Table, known: pa.Table) -> pa.Table:
        """Rows and distinct links of one slice."""
        known = known.sort_by("link")
        links = rows["links"].combine_chunks()
        at = np.searchsorted(known["link"].to_numpy(), links.flatten().to_numpy())
        bounds = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
        out = rows.select(kept)
        for name, column in (("n_best", "best"), ("count_sum", "total")):
            total = np.concatenate([[0], np.cumsum(known[column].to_numpy().astype(np.int64)[at])])[bounds]
            out = out.append_column(name, pa.array(np.diff(total), pa.int64()))
        return out

    types = ", ".join(f"`{c}` {t}" for c, t in docs.select(*kept).dtypes)
    return docs.select(*kept, "links", "slice").groupBy("slice").cogroup(known.groupBy("of_slice")).applyInArrow(
        backed, types + ", n_best long, count_sum long")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align both vocabularies of ``TOKENIZER_DIR`` over the whole ``documents`` table.

    ``groups_sha256`` is the digest of ``groups``, or empty for a row without tokens.
    """
    home = os.environ["TOKENIZER_DIR"]
    rows = aligned(read_table(spark, folder, "documents"), os.path.join(home, "byte_bpe_50k.json"),
                   os.path.join(home, "piece_bpe_32k.model"))
    n_links = F.size("links").cast("long")
    rows = saved(rows.select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"),
                             F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
                             "links", "slice", "slice_links"), "alignments")
    return link_support(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                     "groups_sha256")
