"""Mix a corpus to target domain weights with soft domain membership.

A table of marker words and their weights, learned from labelled documents,
predicts for every document how likely it belongs to each domain. Projected
gradient steps then fit a rate of zero or more for every document, so that the
expected tokens of each domain, over rates and memberships, match the targets.
A rate is the mean number of times a document is to be taken.

Everything is built-in DataFrame functions. A gradient step needs one sum per
domain; a document's rate is computed from the few sums so far, so the steps
keep no state per document.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table, saved

#: Languages of the mix and their shares of its tokens.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
#: Labelled documents that marker words are learned from, about, and markers for each domain.
LABELLED_SAMPLE, MARKERS = 10_000, 16
#: Gradient steps at most, and the miss of any domain's share at which they end.
STEPS, CLOSE = 60, 1e-4


def words_of(text: Column | str) -> Column:
    """The words between blanks, tabs and line ends, lower-cased; null counts as empty."""
    plain = F.lower(F.coalesce(text, F.lit("")))
    for mark in "\n\t\r":
        plain = F.replace(plain, F.lit(mark), F.lit(" "))
    return F.array_remove(F.split(plain, " "), "")


def learn_markers(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Table of ``word, weights``: log-likelihood per domain of a text that holds the word.

    ``labelled`` has ``doc_id, text, domain``. Markers are the words whose share of a
    domain's documents exceeds that of all by most. Rows of other domains are not
    used; of the rest, the hash of the id picks about ``LABELLED_SAMPLE``.
    """
    labelled = labelled.where(F.col("domain").isin(domains))
    share = LABELLED_SAMPLE / max(1, labelled.count())
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    held = sample.select("domain", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
    sizes = sample.groupBy().agg(*(F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)))
    counts = held.groupBy("word").agg(*(F.count_if(F.col("domain") == d).alias(f"c{k}")
                                        for k, d in enumerate(domains)))
    shares = [(F.col(f"c{k}") + 0.5) / (F.col(f"n{k}") + 1) for k in range(len(domains))]
    # One row of sizes, joined to the words of a bounded sample.
    # A marker is in one of fifty texts of some domain at least; most words are in far fewer.
    counts = counts.join(F.broadcast(sizes), F.lit(True)).where(F.greatest(F.lit(0.0), *shares) >= 0.02) \
        .select("word", F.array(*shares).alias("shares"))
    mean = F.aggregate("shares", F.lit(0.0), lambda s, x: s + x) / len(domains)
    ahead = counts.select("word", F.transform("shares", lambda x: F.log(x)).alias("weights"),
                          F.posexplode(F.transform("shares", lambda x: x - mean)).alias("domain", "lead"))
    place = F.row_number().over(Window.partitionBy("domain").orderBy(F.desc("lead"), "word"))
    return ahead.withColumn("place", place).where(F.col("place") <= MARKERS).select("word", "weights").distinct()


def with_membership(docs: DataFrame, markers: DataFrame, domains: list[str]) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``membership``, the chance of each of ``domains`` in their order.

    A text without marker words, an empty one for example, may be of any domain alike.
    """
    rows = markers.orderBy("word").collect()  # ``MARKERS`` for each domain at most
    even = F.array(*[F.lit(0.0)] * len(domains))
    weights = F.create_map(F.lit(""), even, *(
        x for r in rows for x in (F.lit(r.word), F.array(*map(F.lit, r.weights)))))
    markers = F.array(F.lit(""), *(F.lit(r.word) for r in rows))
    # Each step is a column of its own, so that no text is cut into words twice.
    return docs.withColumn("mixing_words", words_of("text")) \
        .withColumns({"n_tokens": F.size("mixing_words").cast("long"),
                      "mixing_words": F.array_intersect("mixing_words", markers)}) \
        .withColumn("mixing_words", F.aggregate("mixing_words", even, lambda s, w: F.zip_with(
            s, F.element_at(weights, w), lambda a, b: a + b))) \
        .withColumn("membership", F.transform("mixing_words", lambda x: 1 / F.aggregate(
            "mixing_words", F.lit(0.0), lambda s, y: s + F.exp(F.least(y - x, F.lit(500.0)))))) \
        .drop("mixing_words")


def _rate(member: Column, steps: list[list[float]], least: float) -> Column:
    """The rate after gradient steps, each cut off at ``least``."""
    if not steps:
        return F.lit(1.0)

    def stepped(rate: Column, step: Column) -> Column:
        return F.greatest(F.lit(float(least)), rate - sum((member[k] * step[k] for k in range(1, len(steps[0]))),
                                                 member[0] * step[0]))

    return F.aggregate(F.array(*(F.array(*map(F.lit, s)) for s in steps)), F.lit(1.0), stepped)


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                 least: float = 0.0) -> DataFrame:
    """``docs`` with ``n_tokens, membership, rate, copies``, which replace columns of these names.

    ``labelled`` has ``doc_id, text, domain``; ``targets`` gives each domain's share of the
    tokens. The mix is as large as it must be for no domain to lose tokens.
    ``membership`` maps each domain to its chance. ``copies`` rounds the rate up or
    down, by a draw from the hash of ``doc_id`` and text, so that the mean is the rate.
    ``least`` is the smallest rate; with 1, every document stays in the mix.

    Null and empty texts have no tokens and are taken about as often as all others.
    Equal rows get equal rates. Domains without any tokens cannot be reached.
    """
    domains = sorted(targets)
    shares = [targets[d] / sum(targets.values()) for d in domains]
    known = with_membership(docs, learn_markers(labelled, domains), domains)
    known = saved(known, "memberships")

    def sums(steps: list[list[float]]) -> list[float]:
        member = F.col("membership")
        weight = F.col("n_tokens") * _rate(member, steps, least)
        row = known.agg(*(F.sum(weight * member[k]) for k in range(len(domains)))).first()
        return [x or 0.0 for x in row]

    have = sums([])
    whole = max((h / s for h, s in zip(have, shares, strict=True) if s), default=0.0)
    steps: list[list[float]] = []
    now = have
    while len(steps) < STEPS and any(abs(n - s * whole) > CLOSE * whole for n, s in zip(now, shares, strict=True)):
        # Memberships of a document add up to 1, so steps scaled by a domain's tokens cannot overshoot.
        steps.append([(n - s * whole) / h if h else 0.0 for n, s, h in zip(now, shares, have, strict=True)])
        now = sums(steps)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    return known.withColumn("rate", _rate(F.col("membership"), steps, least)) \
        .withColumn("copies", F.floor(F.col("rate") + draw).cast("int")) \
        .withColumn("membership", F.map_from_arrays(F.array(*map(F.lit, domains)), "membership"))


def mixed(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0) -> DataFrame:
    """The rows of ``docs``, each as many times as its ``copies``, with all their columns."""
    taken = mixing_rates(docs.select(F.struct("*").alias("own"), "doc_id", "text"), labelled, targets, least)
    return taken.select("own", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("own.*")


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring the ``documents`` table to ``LANGUAGE_TARGETS``, learned from its language labels."""
    docs = read_table(spark, folder, "documents")
    return mixing_rates(docs.select("doc_id", "text"), docs.select("doc_id", "text", F.col("lang").alias("domain")),
                        LANGUAGE_TARGETS).drop("text")
