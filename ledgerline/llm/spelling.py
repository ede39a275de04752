"""Groups the spelling variants of words: which words are one edit apart, and which is the usual form.

Two words are near if one inserted, deleted or replaced letter parts them. The
letters of a word, repeats numbered, are a binary vector; those of near words
differ in at most two places. Of ``PARTS`` parts of all places, at least
``PARTS`` - 2 are therefore equal in both words, and every choice of so many parts
makes one signature. One edit also leaves one half of the longer word as it
is, so a signature holds that half too. Near words share a signature whatever
the edit; an equi-join on signatures finds them, and the edit distance is
verified for each pair found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved

#: Parts of the letter vector; each signature leaves out two of them.
PARTS = 4
#: Different words that a task counts before it passes the counts on.
COUNTED = 400_000
#: Words that it passes on at a time.
PASSED = 20_000

#: Latin-1 letters by byte, A-Z as a-z; everything else is a blank.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def letter_runs(text: str) -> list[bytes]:
    """Maximal runs of ``[A-Za-zÀ-ÿ]`` in Latin-1, A-Z as a-z."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n``: words of ``shortest`` letters or more that occur ``least`` times or more in ``text``.

    Words are maximal runs of ``[A-Za-zÀ-ÿ]``; only A-Z are taken as a-z.
    Null and empty texts have none. Every row counts, repeated ones too. Each
    task adds up its own words first, so a frequent word is shuffled once a task.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def made() -> Iterator[pa.RecordBatch]:
            rest = iter(counts.items())
            while some := list(islice(rest, PASSED)):
                yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode("latin-1") for w, _ in some], pa.string()),
                                                  "n": pa.array([n for _, n in some], pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                counts.update(w for w in letter_runs(text.as_py() or "") if len(w) >= shortest)
                if len(counts) > COUNTED:
                    yield from made()
                    counts.clear()
        yield from made()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)


def signatures(word: str) -> list[int]:
    """Signed 64-bit signatures; any two near words share at least one."""
    parts: list[list[str]] = [[] for _ in range(PARTS)]
    for letter, n in Counter(word).items():
        for k in range(n):
            place = f"{letter}{k}"
            parts[xxhash.xxh32_intdigest(place) % PARTS].append(place)
    spelt = ["".join(sorted(p)) for p in parts]
    halves = []
    for longer in (len(word), len(word) + 1):  # the length of the longer word of a pair
        half = longer // 2
        halves += [f"{longer}<{word[:half]}", f"{longer}>{word[len(word) - longer + half:]}"]
    return [xxhash.xxh64_intdigest(f"{half} {chosen} {'|'.join(spelt[i] for i in chosen)}") - (1 << 63)
            for chosen in combinations(range(PARTS), PARTS - 2) for half in halves]


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of near words: ``word, n, near, near_n``.

    ``words`` has distinct ``word`` and its count ``n``.
    """
    @F.arrow_udf("array<long>")
    def signed(found: pa.Array) -> pa.Array:
        return pa.array([signatures(w) for w in found.to_pylist()], pa.list_(pa.int64()))

    # Few bytes become many rows here, so the words are spread over all cores first.
    words = words.repartition(words.sparkSession.sparkContext.defaultParallelism, "word")
    signed_words = saved(words.select("word", "n", signed("word").alias("signatures")), "signatures")
    signed_words = signed_words.select("word", "n", F.explode("signatures").alias("signature"))
    other = signed_words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    pairs = signed_words.join(other, "signature").where(
        (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).drop("signature").distinct()
    return pairs.select(F.inline(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                 F.col("n").alias("near_n")))))


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual form of each of ``words`` (distinct ``word``, its count ``n``).

    Returns ``word``; ``form``, its near word of the largest count, ties to the
    smaller word, if that is at least ``times`` (2 or more) its own count, else
    null; ``root``, reached by following forms to the last, the word itself if it
    has none; ``n``; ``n_near``, its number of near words; ``form_n``.

    Counts at least double from form to form, so a chain is short. Each pass
    lets every word jump to where its present root points, which halves what
    is left of the chains.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often as the word")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.select("word", "n").join(best, "word", "left")
    usual = -F.col("best.less") >= times * F.col("n")
    forms = saved(found.select("word", F.when(usual, F.col("best.near")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    # Only words with a form move; a root that is no word here has none itself.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(step, "root", "left"), "roots")
        moved = roots.where("further IS NOT NULL").limit(1).count()
        roots = roots.select("word", F.coalesce("further", "root").alias("root"))
        if not moved:
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")


def spelling_groups(docs: DataFrame) -> DataFrame:
    """`spelling_forms` of the words of ``docs`` (column ``text``) with 5 letters and 3 occurrences or more."""
    return spelling_forms(saved(word_counts(docs), "words"))
