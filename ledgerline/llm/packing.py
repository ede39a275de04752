"""Best-fit packing of tokenised documents into training sequences.

Documents become token ids with an end id. Only documents longer than a
sequence are cut. Pieces go, longest first, into the open sequence with the
least room that still fits; a segment tree over the room left finds it in
logarithmic time.

Texts are encoded where they lie. Their pieces are then dealt to tasks, and
ordered within each, by a hash: every task sees the whole mix of lengths, however
the documents are stored. A task packs up to ``BUFFER`` pieces at a time, so memory
does not follow the data; sequences that are not full stay open for its next pieces.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table

#: Pieces, and bytes of their columns, that a task packs at once.
BUFFER, BUFFER_BYTES = 131_072, 48_000_000
#: Bytes of token ids that a task hands on at once.
ENCODED_BYTES = 16_000_000
#: Words and word parts whose ids a worker remembers; then it starts afresh.
REMEMBERED = 600_000


class RoomTree:
    """Open sequences by room left, 0 to ``size``: a binary tree over the rooms.

    A node is set when any room below it has an open sequence.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.node = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        at = room + self.leaves
        while at and not self.node[at]:
            self.node[at] = 1
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of ``length`` or more."""
        node, at = self.node, length + self.leaves
        if not node[at]:
            while at > 1 and (at & 1 or not node[at + 1]):  # no room to the right below this parent
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if node[2 * at] else 2 * at + 1
        room = at - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            while at and not (at < self.leaves and (node[2 * at] or node[2 * at + 1])):
                node[at] = 0
                at >>= 1
        return room, sequence


class Packer:
    """Places pieces into sequences of ``size`` tokens; sequences are numbered from 0."""

    def __init__(self, size: int):
        self.size, self.tree, self.made = size, RoomTree(size), 0

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece, placed longest first."""
        sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for i in np.argsort(-lengths, kind="stable"):
            length = int(lengths[i])
            found = self.tree.take(length)
            if found is None:
                found, self.made = (self.size, self.made), self.made + 1
            room, sequences[i] = found
            offsets[i] = self.size - room
            if room > length:
                self.tree.add(room - length, int(sequences[i]))
        return sequences, offsets


def fast_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from text to token ids (unsigned 32-bit, little-endian).

    For byte-level BPE vocabularies that fold case and drop white space: words
    between blanks then have ids of their own, which are remembered. Words of
    Latin letters are cut by the tokenizer's own pattern here, all others by
    the tokenizer. So are words that hold one of the tokenizer's added tokens.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    added = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    holds_added = re.compile("|".join(added) or r"(?!)", re.IGNORECASE).search
    normalize, split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    cut = regex.compile(json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]
                        ["pattern"]["Regex"]).findall
    # Byte-level vocabularies write each byte as a letter: printable ones as themselves, the rest from 256 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip(printed, map(chr, printed), strict=True))
    letters |= {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in letters)}
    words: dict[str, bytes] = {}
    parts: dict[str, bytes] = {}

    def ids_of(word: str) -> bytes:
        if holds_added(word):
            return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if word.isprintable() and max(word) < "\u0250":
            found = [x if x.isascii() else x.encode().decode("latin-1").translate(letters)
                     for x in cut(word.lower())]
        else:
            found = [x for x, _ in split(normalize(word))]
        for k, part in enumerate(found):
            ids = parts.get(part)
            if ids is None:
                ids = array("I", [t.id for t in tokenize(part)]).tobytes()
                if len(part) < 64:
                    parts[part] = ids
            found[k] = ids
        return b"".join(found)

    def encode(text: str) -> bytes:
        for known in (words, parts):
            if len(known) > REMEMBERED:
                known.clear()
        found = []
        for word in text.replace("\n", " ").split(" "):
            ids = words.get(word)
            if ids is None:
                ids = ids_of(word) if word else b""
                if len(word) < 64:
                    words[word] = ids
            found.append(ids)
        return b"".join(found)

    return encode


_encoders: dict[int, Callable[[str], bytes]] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document and an end id, cut into pieces of at most ``size``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length`` and ``ids`` (binary, unsigned 32-bit little-endian). A null or
    empty text is one piece that holds the end id. Rows that repeat an id, or have a
    null id, are documents of their own. Other columns are not read. The
    tokenizer's file is read where the job is started.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(sent.value)
        if key not in _encoders:
            _encoders[key] = fast_encoder(sent.value)
        encode, rows, held = _encoders[key], [], 0

        def made() -> pa.RecordBatch:
            doc, piece, start, ids = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                [id_col, "piece", "start", "length", "ids"])

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                rows += [(doc.as_py(), piece, at // 4, ids[at:at + 4 * size])
                         for piece, at in enumerate(range(0, len(ids), 4 * size))]
                held += len(ids)
                if held >= ENCODED_BYTES:
                    yield made()
                    rows, held = [], 0
        if rows:
            yield made()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        encoded, f"`{id_col}` long, piece int, start long, length long, ids binary")


def placed(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give each row, ``length`` tokens long, its ``sequence_id`` and ``offset`` there (without gaps).

    No sequence holds more than ``size`` tokens or pieces of two tasks. All other
    columns are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = Packer(size), TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            sequences, offsets = packer.place(rows["length"].to_numpy())
            yield from rows.append_column("sequence_id", pa.array(sequences + first)).append_column(
                "offset", pa.array(offsets)).to_batches()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BUFFER or sum(b.nbytes for b in held) >= BUFFER_BYTES:
                yield from packed()
                held.clear()
        if held:
            yield from packed()

    # All columns are part of the hash, so that rows without an id spread too.
    types = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    dealt = pieces.withColumn("deal", F.xxhash64(*pieces.columns)).repartition("deal").sortWithinPartitions("deal")
    return dealt.drop("deal").mapInArrow(run, types + ", sequence_id long, offset long")


def pack(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens: `token_pieces`, `placed`."""
    return placed(token_pieces(docs, tokenizer_file, size, end_id, id_col, text_col), size)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_digests(docs: DataFrame) -> DataFrame:
    """Where each piece of ``docs`` is packed, with a checksum in place of its ids."""
    pieces = token_pieces(docs, default_tokenizer())
    return placed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table."""
    return packed_digests(read_table(spark, folder, "documents"))
