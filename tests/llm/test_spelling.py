"""Spelling variants against a comparison of all pairs, on words made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerline.llm.spelling import spelling_groups, word_counts


def documents(spark, texts):
    return spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) <= 1 and any(
        a[:i] + a[i + len(a) + 1 - len(b):] == b[:i] + b[i + 1:] for i in range(len(b)))


def brute_forms(texts) -> dict:
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), words.get(form[w]))
    return out


def texts_with_variants() -> list[str | None]:
    """Invented words with chains of misspellings, ties, accents and letters in other order."""
    draw = random.Random(3)
    texts: list[str | None] = [None, "", "12 -- 34", "tiny word", "漢字naïve漢字naïve naïve", "ÀÉÎ×÷ "  * 3]
    for _ in range(60):
        word, n = "".join(draw.choices("abdeÉé", k=draw.randint(4, 12))), 200
        while n >= 2 and word:
            texts.append(f"{word}-{word.upper() if word.isascii() else word}, " * (n // 2))
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice("abde") + word[at:],
                                word[:at] + draw.choice("abde") + word[at + 1:]])
            n = int(n / draw.choice([1, 1.5, 2, 3]))
            if draw.random() < 0.1:
                break
    return texts


def test_forms_and_roots(spark):
    texts = texts_with_variants()
    want = brute_forms(texts)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in
           spelling_groups(documents(spark, texts).repartition(3)).collect()}
    assert got == want
    assert any(root not in (w, form) for w, (form, root, *_) in want.items())  # chains of two or more


def test_counts_survive_full_tables(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.spelling.COUNTED", 5)
    texts = texts_with_variants()
    got = {r.word: r.n for r in word_counts(documents(spark, texts)).collect()}
    assert got == {w: row[2] for w, row in brute_forms(texts).items()}


def test_no_words(spark):
    assert spelling_groups(documents(spark, [])).collect() == []
    assert spelling_groups(documents(spark, [None, "", "a b c"])).collect() == []
