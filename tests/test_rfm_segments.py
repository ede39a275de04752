"""The segment label of every combination of scores, worked out by hand."""

from __future__ import annotations

from ledgerline.plans import rfm

NAMES = {"C": "Champions", "L": "Loyal", "R": "Recent", "P": "Potential Loyalist", "A": "At Risk", "X": "Lost",
         "N": "Needs Attention"}

#: For each recency score, one word per frequency score 1 to 4, one letter per monetary score 1 to 4.
LABELS = {1: "NNNN XXXX AAAA AAAA", 2: "NNPP NNPP AAPP AAPP", 3: "NNPP NNPP LLLL LLLL", 4: "RRRR RRRR LLCC LLCC"}


def test_all_score_combinations(spark):
    want = {(r, f, m): NAMES[letter] for r, words in LABELS.items()
            for f, word in enumerate(words.split(), 1) for m, letter in enumerate(word, 1)}
    scored = spark.createDataFrame(list(want), "r_score long, f_score long, m_score long")
    got = {(x.r_score, x.f_score, x.m_score): (x.rfm_segment, x.rfm_total) for x in rfm.segment(scored).collect()}
    assert got == {k: (label, sum(k)) for k, label in want.items()} and len(want) == 64
