"""Token counts and token alignment against the tokenizers' own output, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import token_alignment, token_counts
from ledgerline.llm.storage import saved

LETTERS = [*"ab  \n\t'sdtl'l123.,!?é漢字  \u0085\x1c🙂\x00", " the", "ing", "<|endoftext|>", "<s>", "▁"]


def files() -> tuple[str, str]:
    home = os.environ["TOKENIZER_DIR"]
    return os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model")


def odd_texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(7)
    rows: list[tuple[int | None, str | None]] = [
        (i, "".join(draw.choices(LETTERS, k=draw.randint(1, 60)))) for i in range(300)]
    return [*rows, (300, None), (301, ""), (302, " "), (303, "x" * 30_000), (304, "the same"), (305, "the same"),
            (305, "the same"), (None, "no id"), (None, None), (306, "word " * 20_000)]


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_tokens int, slice string")


def test_token_counts_equal_the_tokenizer(spark):
    rows = odd_texts()
    tokenizer = Tokenizer.from_file(files()[0])
    want = Counter()
    for i, text in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want[i, len((text or "").encode()), n, n > 1024] += 1
    got = token_counts.with_token_counts(documents(spark, rows), files()[0]).collect()
    assert Counter(map(tuple, got)) == want


def test_every_pair_of_code_points_is_cut_as_by_the_tokenizer():
    with open(files()[0], encoding="utf-8") as file:
        count = token_counts.TextCounter(file.read())
    tokenizer = Tokenizer.from_file(files()[0])
    for code in [*range(0, 0x3400), *range(0x3400, 0xD800, 97), *range(0xE000, 0x20000, 97)]:
        text = f"a {chr(code)}1{chr(code)}{chr(code)}"
        assert count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), hex(code)


def brute_alignment(rows):
    """Per row: tokens of both sides, groups as text, and linked pairs of ids."""
    tokenizer = Tokenizer.from_file(files()[0])
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files()[1])
    letters = token_counts.byte_letters()
    out = []
    for _, text in rows:
        whole = b" " + (text or "").encode()
        a = tokenizer.encode(" " + text, add_special_tokens=False) if text else None
        a = [(i, len([letters[x] for x in t])) for i, t in zip(a.ids, a.tokens, strict=True)] if a else []
        b, said = [], b""
        for i in pieces.encode(text or ""):
            piece = pieces.id_to_piece(i)
            spelt = bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            b.append((i, len(spelt)))
            said += spelt
        if said != whole:
            a = b = []
        ends = []
        for side in (a, b):
            at, found = 0, {}
            for i, size in side:
                at += size
                found[at] = i
            ends.append(found)
        common = sorted(ends[0].keys() & ends[1].keys())
        groups, before = [], 0
        for end in common:
            groups.append("|".join(",".join(str(i) for at, i in found.items() if before < at <= end)
                                   for found in ends))
            before = end
        out.append((len(a), len(b), ";".join(groups), [(ends[0][e], ends[1][e]) for e in common]))
    return out


@pytest.mark.parametrize("slice_size", [500, token_alignment.SLICE])
def test_alignment_and_its_support(spark, monkeypatch, slice_size):
    monkeypatch.setattr(token_alignment, "SLICE", slice_size)
    rows = odd_texts()[:-1]
    want_rows = brute_alignment(rows)
    linked = Counter(pair for *_, links in want_rows for pair in links)
    most = {}
    for (_, b), n in linked.items():
        most[b] = max(most.get(b, 0), n)
    want = Counter((i, n_a, n_b, groups, len(links), sum(linked[p] == most[p[1]] for p in links),
                    sum(linked[p] for p in links))
                   for (i, _), (n_a, n_b, groups, links) in zip(rows, want_rows, strict=True))
    made = saved(token_alignment.aligned(documents(spark, rows).repartition(3), *files()), "test")
    got = token_alignment.link_support(made.withColumn("n_links", F.size("links"))).select(
        "doc_id", "n_a", "n_b", "groups", "n_links", "n_best", "count_sum").collect()
    assert sum(n for (_, n_a, *_), n in want.items() if n_a) > 100
    assert Counter(map(tuple, got)) == want


def test_registered_jobs(spark, data_dir):
    folder = str(data_dir / "odd")
    rows = token_alignment.document_alignments(spark, folder).collect()
    counts = {r.doc_id: r for r in token_counts.document_token_counts(spark, folder).collect()}
    assert len(rows) == len(counts) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.groups_sha256 == "" for r in rows if r.n_a == 0)
    assert all(len(r.groups_sha256) == 64 and 0 < r.n_best <= r.n_links for r in rows if r.n_a)
    assert counts[rows[0].doc_id].n_bytes >= 0


def test_tables_without_rows(spark):
    nothing = documents(spark, []).select("doc_id", "text")
    assert token_counts.with_token_counts(nothing, files()[0]).collect() == []
    made = saved(token_alignment.aligned(nothing, *files()), "test")
    assert token_alignment.link_support(made).collect() == []


def test_one_digest_by_hand(spark):
    rows = brute_alignment([(1, "tokens")])
    made = token_alignment.aligned(documents(spark, [(1, "tokens")]), *files()).select(F.sha2("groups", 256)).first()[0]
    assert made == hashlib.sha256(rows[0][2].encode()).hexdigest()
