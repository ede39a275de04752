"""Corpus operators against brute-force results, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (fingerprints, html_text, language_model, mixing, near_duplicates, neighbours, packing,
                            text_quality, toxicity, url_filter, words)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b + c for a in ("ba", "de", "li", "mo", "ru") for b in "aeiou" for c in ("n", "s", "t", "")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, ties, nulls, blanks, short and very long texts."""
    base = prose(1, 200).split()
    near = [*base[:100], "changed", *base[101:]]
    far = [x if i % 7 else "other" for i, x in enumerate(base)]
    return [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(far)), (4, " ".join(base).upper()), (5, None),
            (6, ""), (7, " \n\t "), (8, "one two"), (9, "One  two"), (10, prose(2, 60_000)), (11, "x" * 200_000),
            (12, prose(3, 300)), (13, "漢字 é ß " * 40), (None, "one two"), (None, None)]


def documents(spark, rows=None):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, "a", 1.5) for r in (odd_texts() if rows is None else rows)],
                                 "doc_id long, text string, digest string, score double")


def shingle_set(text: str | None) -> set:
    found = WORD.findall((text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}


def brute_groups(rows) -> dict[int, int]:
    sets = {i: shingle_set(t) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_near_duplicate_groups(spark):
    rows = odd_texts()
    template = prose(5, 120).split()
    for i in range(60):  # one large group whose members differ from each other
        draw = random.Random(i)
        rows.append((100 + i, " ".join("new" + w if draw.random() < 0.02 else w for w in template)))
    got = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    want = brute_groups(rows)
    sizes = {i: len(shingle_set(t)) for i, t in rows}
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.component_id, row.kept) == (want[row.doc_id], want[row.doc_id] == row.doc_id)
            assert row.n_shingles == sizes[row.doc_id]


def test_near_duplicates_of_nothing(spark):
    empty = documents(spark, [])
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert near_duplicates.without_near_duplicates(documents(spark)).columns == empty.columns


def test_blocks_find_links_without_the_head():
    """A chain: each member is near the next only."""
    texts = [" ".join(f"w{i}" for i in range(k * 35, k * 35 + 300)) for k in range(5)]
    sets = list(near_duplicates._sets(pa.array(texts)))
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(texts)], ["doc", "text"])
    signed = next(near_duplicates._signed(iter([batch]))).to_pandas()
    signed["bands"] = [np.zeros(near_duplicates.BANDS, np.int64)] * 5
    frame = pd.DataFrame({"doc": range(5), "component": range(5), "signature": signed["signature"],
                          "bands": signed["bands"], "shingles": [s.tobytes() for s in sets], "band": 0,
                          "block": 0, "low": 0, "high": 0})
    links = {tuple(sorted(x)) for x in near_duplicates._joined_in_block(frame).itertuples(index=False)}
    assert links == {(0, 1), (1, 2), (2, 3), (3, 4)}


def test_packing_round_trip(spark):
    file = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(file)
    rows = [r for r in odd_texts() if r[0] is not None]
    pieces = packing.pack(documents(spark, rows), file, size=256).collect()
    whole = {i: b"" for i, _ in rows}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert piece.start * 4 == len(whole[piece.doc_id]) and piece.length * 4 == len(piece.ids)
        whole[piece.doc_id] += piece.ids
    for doc_id, text in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(whole[doc_id], "<u4").tolist() == want
    ends = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends[piece.sequence_id]
        ends[piece.sequence_id] += piece.length
    assert max(ends.values()) <= 256
    assert packing.pack(documents(spark, []), file).count() == 0


def test_packing_pairs_lengths_that_are_stored_apart(spark):
    """Short documents come first, in files of their own; each fits with one long document."""
    rows = [(i, "a " * (89 if i < 3000 else 109)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(4, "doc_id")
    pieces = packing.pack(docs, packing.default_tokenizer(), size=200)
    assert pieces.select("sequence_id").distinct().count() < 1.1 * 3000


def test_encoder_keeps_added_tokens():
    """Texts with the tokenizer's own marks, made up for the test."""
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        content = file.read()
    encode, tokenizer = packing.fast_encoder(content), Tokenizer.from_str(content)
    for text in ("end <|endoftext|> here", "a<|endoftext|>b", "<|startoftext|><|endoftext|>", "<|ENDOFTEXT|> x",
                 "two\n<|startoftext|>\twords é<|endoftext|>.", "<|endoftext", "x" * 70 + "<|endoftext|>"):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 101, 500)
    packer = packing.Packer(100)
    sequences, offsets = packer.place(lengths)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        left = min(fits) if fits else 100
        if fits:
            room.remove(left)
        assert offsets[i] == 100 - left
        room.append(left - lengths[i])
    assert packer.made == len(room) == sequences.max() + 1


def test_url_rules(spark):
    urls = [None, "", "no scheme/net/", "HTTP://WWW.Example.NET/en/1?x=/de/", "http://a.example.net/de/", "x://net",
            "http://example.com/de", "http://my-example.com/de/", "http://a.org/fr/?q", "http://a.net#x/", "http://b.net/",
            "http://a://b.net/"]
    rows = url_filter.judge_urls(spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)],
                                                       "page_id int, url string, rule string"),
                                 url_filter.SECTION_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("www.example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "/de/", "net/", "block"),
        ("net", "", None, "allow"), ("example.com", "/de", None, "allow"), ("my-example.com", "/de/", None, "allow"),
        ("a.org", "/fr/", "org/fr/", "allow"), ("a.net", "", None, "allow"), ("b.net", "/", "net/", "block"),
        ("a:", "//b.net/", None, "allow")]


def test_page_text():
    page = """<html><head><title>T</title></head><body><header><a href="/">Home</a></header><nav><ul><li>
      <a href="/a">Menu</a></ul></nav><div class="cookie-notice">We use cookies on this site, please agree to it.</div>
      <article><h1>Big &amp; small</h1><p>First
      part<br>goes on.<div class="ad">Buy now, it is the best thing you can buy this whole year.</div><p>Yes.</p>
      <script>var a = "<p>no</p>";</script><table><tr><td>1 &lt; 2</table></article>
      <section id="comments"><p>I have read all of this article and I do not agree with it.</p></section>
      <aside>More</aside><form><label>Name</label></form><footer>&copy; us"""
    assert html_text.main_text(page) == "Big & small\nFirst part goes on.\nYes.\n1 < 2"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""


FIRST = ("The council met on Tuesday to discuss the new bridge over the river, which has been planned for more than "
         "ten years and was delayed twice.")
SECOND = "Work is expected to start in spring. Two lanes will stay open, according to the plan shown to residents."
STORY = f"<h1>New bridge approved</h1><p>{FIRST}</p><p>{SECOND}</p>"


@pytest.mark.parametrize("page", [
    '<body class="home has-sidebar">{nav}<div id="content">{story}</div>{foot}',
    '<body><form id="aspnetForm">{nav}<div>{story}</div>{foot}</form>',
    '<body>{nav}<article class="post tag-social">{story}</article>{foot}',
    '<body>{nav}<div class="article share-on">{story}</div>{foot}',
    '<body>{nav}<article><header class="entry-header">{story}</header></article>{foot}',
    "<body>{story}",
    '<body>{nav}<main>{story}</main><div class="comments"><p>{first}</p><p>{first}</p></div>{foot}',
])
def test_article_of_common_layouts(page):
    """Layouts made up after those of common site builders."""
    html = page.format(nav='<nav><a href="/">Home</a> <a href="/n">News</a></nav>', story=STORY, first=FIRST,
                       foot="<footer>Imprint and contact</footer>")
    assert html_text.main_text(html) == f"New bridge approved\n{FIRST}\n{SECOND}"


def test_short_paragraphs_stay_with_their_siblings():
    page = f"<body><div><p>It is decided.</p><p>{FIRST}</p><p>{SECOND}</p><p>More follows.</p></div>"
    assert html_text.main_text(page) == f"It is decided.\n{FIRST}\n{SECOND}\nMore follows."


@pytest.mark.parametrize("broken", ["<a ", "<div>", "</p>", "<form>", "<svg>", '<a "'])
def test_broken_pages_take_time_in_proportion(broken):
    """Deliberately broken markup of about 1 MB."""
    began = time.process_time()
    html_text.main_text("<div>" * 10_000 + broken * (1_000_000 // len(broken)))
    assert time.process_time() - began < 20


@pytest.mark.parametrize("before", [
    "<head><title>T</title><meta charset=utf-8><body>", "<head id=header><title>T</title>", "<body><svg width='1'/>",
    "<body><svg/><svg><text>no</text></svg>", "<body><script src='a.js'/>", "<body><svg><path d='M0 0'>",
    "<body><object data='a'>", "<HEAD><STYLE>p {}</STYLE></HEAD>"])
def test_page_text_after_elements_without_end_tag(before):
    article = "<article><p>The whole article is here.</p><p>It has two parts.</p></article>"
    assert html_text.main_text(before + article) == "The whole article is here.\nIt has two parts."


def test_minimum_cut_is_minimal():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 8)
        evidence = [rng.uniform(-2, 2) for _ in range(n)]
        ties = [(i, i + 1, rng.random()) for i in range(n - 1)] + [(0, n - 1, rng.random())] * (n > 2)

        def cost(side, evidence=evidence, ties=ties):
            return sum(max(0, e) if not s else max(0, -e) for e, s in zip(evidence, side, strict=True)) \
                + sum(w for a, b, w in ties if side[a] != side[b])

        least = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(html_text.minimum_cut(evidence, ties)) == pytest.approx(least)


def test_classifiers_on_held_out_rows(spark):
    """Marked words stand for insults, capitals with marks for junk; both are made up."""
    bad = ["grumblefex", "snarkwort", "blatherpug"]
    rows, labels = [], []
    for i in range(600):
        text = prose(i, 60)
        toxic, good = i % 8 == 0, i % 5 != 0
        if toxic:
            text += f" {bad[i % 3]}, {bad[(i + 1) % 3]}."
        if not good:
            text = text.upper().replace(" ", "!! ")
        rows.append((i, text))
        labels.append((i, int(toxic), int(good)))
    docs = documents(spark, [*rows, (None, None), (1000, "")])
    marked = spark.createDataFrame(labels[:300], "doc_id long, toxic int, quality int")
    clean = toxicity.without_toxic(docs, marked)
    left = {r.doc_id for r in clean.select("doc_id").collect()}
    assert clean.columns == docs.columns and {None, 1000} <= left
    held = labels[300:]
    assert sum((i in left) != (not toxic) for i, toxic, _ in held) <= 6
    left = {r.doc_id for r in text_quality.only_good(docs, marked).select("doc_id").collect()}
    assert sum((i in left) != bool(good) for i, _, good in held) <= 6
    assert toxicity.without_toxic(docs, marked.limit(0)).count() == docs.count()


def test_quality_rejects_few_words_over_and_over(spark):
    """Made-up texts: junk repeats single words, spam with clean punctuation repeats a phrase."""
    rows, labels = [], []
    for i in range(600):
        text = prose(i, 80)
        if i % 5 == 0:
            text = " ".join([text.split()[0]] * 80)
        rows.append((i, f"{text[:100].capitalize()}, {text[100:]}."))
        labels.append((i, int(i % 5 != 0)))
    spam = [(1000 + i, "Buy cheap pills, " + "buy cheap pills " * (10 + i) + "now.") for i in range(50)]
    docs = documents(spark, rows + spam + [(2000, "one"), (2001, "")])
    left = {r.doc_id for r in text_quality.only_good(
        docs, spark.createDataFrame(labels[:300], "doc_id long, quality int")).collect()}
    assert left == {i for i, good in labels if good} | {2000, 2001}


def test_language_model_counts(spark):
    rows = odd_texts()
    got = language_model.score_texts(documents(spark, rows).select("doc_id", "text")).collect()
    held = {r.doc_id for r in documents(spark, rows).where(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1).collect()}
    tokens = {i: [*WORD.findall((t or "").lower()), None] for i, t in rows if i is not None}
    counts = Counter(x for i, found in tokens.items() if i not in held for x in found)
    whole = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for row in got:
        assert row.train_tokens == sum(counts.values()) and row.score < 0
        if row.doc_id is not None:
            found = tokens[row.doc_id]
            assert row.base_score == pytest.approx(sum(math.log10(counts[x] + 0.5) - whole for x in found))
            assert (row.n_tokens, row.held_out) == (len(found), row.doc_id in held)
            assert row.n_known == sum(counts[x] > 0 for x in found)


@pytest.mark.parametrize("size", [1, 2, 16, 241, 5000])
def test_symbol_probabilities_add_up(size):
    model = language_model.Model(language_model.huffman(np.arange(size) ** 2))
    model.weights += np.random.default_rng(1).normal(0, 0.5, model.weights.shape).astype(np.float32)
    every = np.arange(model.tree.nodes.shape[1])
    assert len(every) >= size
    total = model.run(every, np.full_like(every, 5), np.full_like(every, 9), learn=False)
    assert np.exp(total).sum() == pytest.approx(1, abs=1e-4)


def test_language_model_learns_contexts_of_all_common_words(spark):
    """Each of 600 equally frequent words is followed by one other, always the same."""
    draw = random.Random(6)
    rows = [(i, " ".join(f"left{k} right{k}" for k in draw.choices(range(300), k=150))) for i in range(600)]
    got = language_model.score_texts(documents(spark, rows).select("doc_id", "text")).where("held_out").agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (got[0] - got[1]) / got[2] > 0.7


def test_fingerprints_of_edits(spark):
    rows = [r for r in odd_texts() if r[0] is not None]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(spark, rows)).collect()}
    ordered = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        text, following = text or "", following or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        for value, other in ((got[i].near_edited, edited), (got[i].near_next, following)):
            a, b = shingle_set(text), shingle_set(other)
            assert value == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.2)
    assert got[1].fingerprint == got[4].fingerprint


def test_sketches_merge():
    parts = [prose(8, 4000), prose(9, 4000)]
    one, two = fingerprints.sketches(pa.array(parts))
    both = fingerprints.merge(one, two)
    assert fingerprints.distinct_shingles(both) == pytest.approx(7992, rel=0.3)
    assert fingerprints.containment(one, both) == pytest.approx(1, abs=0.25)
    assert (fingerprints.from_text(fingerprints.as_text(both)) == both).all()


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 16)) * rng.uniform(0.5, 2, (400, 1)))]
    vectors += [(400 + i, vectors[0][1]) for i in range(60)]  # equal vectors tie
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v, 0.0) for i, v in vectors + odd], "vec_id long, embedding array<double>, score double")
    got: dict[int, list] = {}
    for row in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    ids, stacked = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    found = 0
    for query in range(0, 460, 20):
        score = (stacked * stacked[query]).sum(1)
        score[query] = -np.inf
        want = ids[np.lexsort((ids, -score))[:5]].tolist()
        assert len(got[query]) == 5 and all(s == pytest.approx(score[i]) for i, s in got[query])
        found += len(set(want) & {i for i, _ in got[query]})
    assert len(got) == 23 and found >= 0.9 * 5 * 23
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize(("n", "longest"), [(10, 1), (1500, 100)])
def test_neighbours_of_few_rows_and_beside_a_very_long_one(spark, n, longest):
    vectors = np.random.default_rng(3).normal(size=(n, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[1] *= longest
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got: dict[int, set] = {i: set() for i in range(0, n, 10)}
    for row in neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect():
        got[row.query_id].add(row.vec_id)
    found = 0
    for query, ids in got.items():
        score = vectors @ vectors[query]
        score[query] = -np.inf
        assert len(ids) == min(20, n - 1)
        found += len(ids & set(np.argsort(-score)[:min(20, n - 1)].tolist()))
    assert found >= 0.9 * min(20, n - 1) * len(got)


def test_mix_reaches_targets(spark):
    """Two made-up languages, told apart by a few words."""
    rows = [(i, prose(i, 40) + (" zig zag" if i % 4 else " hum hom"), "zig" if i % 4 else "hum") for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None), (999, "", None)], "doc_id long, text string, rate string")
    labelled = docs.select("doc_id", "text", F.col("rate").alias("domain")).where("doc_id < 200")
    out = mixing.mixing_rates(docs, labelled, {"zig": 0.5, "hum": 0.5})
    sums = out.agg(*(F.sum(F.col("n_tokens") * F.col("rate") * F.col("membership")[d]) for d in ("zig", "hum"))).first()
    assert sums[0] == pytest.approx(sums[1], rel=0.01) and out.count() == 402
    taken = mixing.mixed(docs, labelled, {"zig": 0.5, "hum": 0.5}, least=1.0)
    assert taken.columns == docs.columns and taken.select("doc_id").distinct().count() == 402
    assert mixing.mixed(docs.limit(0), labelled, {"zig": 1.0}).count() == 0


def test_words_match_their_definition():
    texts = ["Hello hello\tHELLO", None, "", "é É", "a b"]
    blocks = list(words.text_blocks(pa.array(texts)))
    assert len(blocks) == 1 and np.diff(blocks[0].bounds).tolist() == [3, 0, 0, 2, 2]
    assert len(set(blocks[0].hashes.tolist())) == 5
    assert os.path.exists(packing.default_tokenizer())
