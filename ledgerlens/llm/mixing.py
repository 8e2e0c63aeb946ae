"""Mix documents to target weights per domain when domains are only known softly.

A classifier fitted on a labelled table gives each document a probability for each domain.
Every document then gets a rate, the expected number of times it is used, such that the
expected tokens of each domain match the targets. The rates solve a nonnegative least-squares
problem by projected gradient steps: each step needs the domains' totals only, one small
aggregate over all documents, so neither rates nor documents leave the cluster.

Everything runs on DataFrame functions. Tokens are words, whatever white space is
between them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_dir

from .samples import labelled_documents

#: Telling words that the classifier keeps for each domain.
WORDS_PER_DOMAIN = 300
#: Sampled documents that a telling word occurs in, at least.
LEAST_DOCUMENTS = 5
#: Telling words in a text that are told apart by number; more count as so many.
MOST_WORDS = 8
#: Gradient steps at most; a few suffice.
MOST_STEPS = 30
_CLOSE = 1e-6


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\h\v]+"), "")


def domain_scores(docs: DataFrame, labelled: DataFrame, expected_shares: Mapping[str, float], sample: int = 20_000,
                  key: str = "doc_id", text: str = "text") -> Callable[[Column], Column]:
    """A function of a column of words that gives each domain's log probability, up to a constant, in an array.

    ``expected_shares`` has each domain's share as far as labels don't tell; it counts as much
    as one labelled document. ``labelled`` has the key and ``domain``. For every domain, the words that occur
    significantly more often in its documents are found. How many of them a text has, none
    included, then tells for or against each domain as it did in the labelled documents.
    """
    domains = list(expected_shares)
    numbers = range(len(domains))
    labelled = labelled.where(F.col("domain").isin(domains))
    taught = (labelled_documents(docs.select(key, F.col(text).alias("text")), labelled, sample, key)
              .select("domain", F.array_distinct(_words(F.col("text"))).alias("words")))
    held = dict(taught.groupBy("domain").count().collect())
    sizes = [held.get(d, 0) for d in domains]
    total = max(sum(sizes), 1)

    counts = (taught.select("domain", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("n"), *(F.count_if(F.col("domain") == d).alias(f"n_{i}") for i, d in enumerate(domains)))
              .where(F.col("n") >= LEAST_DOCUMENTS))
    expected = [F.col("n") * (size / total) for size in sizes]
    excess = [(F.col(f"n_{i}") - e) / F.sqrt(e + 1) for i, e in enumerate(expected)]
    is_telling = [(F.col(f"n_{i}") > 2 * e) & (excess[i] > 3) for i, e in enumerate(expected)]
    telling = counts.select("word", *(F.when(t, excess[i]).alias(f"excess_{i}") for i, t in enumerate(is_telling)))
    telling = telling.where(F.greatest(F.lit(0.0), *(f"excess_{i}" for i in numbers)) > 0).checkpoint()
    present = []
    for i in numbers:
        best = (telling.where(F.col(f"excess_{i}") > 0).orderBy(F.desc(f"excess_{i}"), "word")
                .limit(WORDS_PER_DOMAIN).select("word").collect())
        words = F.array(*(F.lit(row[0]) for row in best)).cast("array<string>")
        present.append(lambda held, words=words: F.least(F.size(F.array_intersect(held, words)), F.lit(MOST_WORDS)))

    seen = taught.select("domain", *(p(F.col("words")).alias(f"p_{i}") for i, p in enumerate(present)))
    tally = np.ones((len(domains), MOST_WORDS + 1, len(domains)))  # by list, words present and domain
    for domain, *found, count in seen.groupBy(*seen.columns).count().collect():
        for i, p in enumerate(found):
            tally[i, p, domains.index(domain)] += count
    chances = np.log(tally / tally.sum(axis=1, keepdims=True))
    tables = [[F.array(*(F.lit(float(v)) for v in chances[i, :, d])) for i in numbers] for d in numbers]
    prior = [float(np.log(max(n + expected_shares[d], 1e-9))) for n, d in zip(sizes, domains, strict=True)]
    return lambda words: F.transform(
        F.array(F.array(*(p(words) for p in present))),
        lambda p: F.array(*(sum((tables[d][i][p[i]] for i in numbers), F.lit(prior[d])) for d in numbers)))[0]


def _softmax(scores: Column) -> Column:
    raised = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(raised, lambda e: e / F.aggregate(raised, F.lit(0.0), lambda total, x: total + x))


def wanted_tokens(totals: np.ndarray, share: np.ndarray, bounded: np.ndarray, tokens: float | None = None) -> np.ndarray:
    """Tokens wanted of each domain, from those that it has and its share of all wanted ones.

    A bounded domain that has less than its share is wanted as it is; domains that aren't
    bounded make up for it. Without ``tokens`` the sum is the largest that repeats no domain.
    """
    free = ~bounded & (share > 0)
    part = share[free].sum()
    rest = np.where(free, share, 0.0) / part
    if tokens is None:
        tokens = min(totals[free] / share[free])
        held = tokens * part
        # The sum is the least that any choice of scarce domains gives; the scarcest are scarce first.
        for i in sorted(np.flatnonzero(bounded & (share > 0)), key=lambda i: totals[i] / share[i]):
            held, part = held + totals[i], part + share[i]
            tokens = min(tokens, held / part)
    goal = np.where(bounded, np.minimum(totals, share * tokens), 0.0)
    return goal + rest * (tokens - goal.sum())


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], tokens: float | None = None,
                   at_most: Collection[str] = (), key: str = "doc_id", text: str = "text", seed: int = 23) -> DataFrame:
    """One row per document: its key, ``tokens``, ``posteriors``, ``rate`` and ``copies``.

    ``targets`` gives each domain's share of all expected tokens. For the domains in ``at_most``,
    which can't be all, it is an upper bound: one that has less stays as it is and doesn't
    shrink the others. ``tokens`` is the total; by default it is the largest that repeats no
    domain. Without labels, domains are taken to have their target shares. ``copies`` is the rate rounded up or down
    at random, by a hash of the key, so that it equals the rate on average.

    A NULL or empty text has no tokens, the prior's posteriors and a rate like any other.
    Labels of other domains, or NULL, teach nothing. Repeated rows get equal
    values; an empty table gives an empty result. Other columns are ignored.
    """
    work_dir(docs.sparkSession)
    domains = list(targets)
    numbers = range(len(domains))
    share = np.array([targets[d] for d in domains], dtype=float)
    share /= share.sum()
    bounded = np.array([d in at_most for d in domains])
    scores = domain_scores(docs, labelled, dict(zip(domains, share.tolist(), strict=True)), key=key, text=text)
    judged = (docs.select(F.col(key).alias(key), _words(F.col(text)).alias("words"))
              .select(key, F.size("words").cast("long").alias("tokens"), scores(F.col("words")).alias("scores"))
              .select(key, "tokens", _softmax(F.col("scores")).alias("posteriors")))
    judged = judged.checkpoint()  # every step reads it; texts are read once

    chance = [F.col("posteriors")[i] for i in numbers]
    weighted = [F.col("tokens") * c for c in chance]
    row = judged.agg(*(F.sum(w * c) for w in weighted for c in chance)).first()
    # How the domains' totals answer to a step. Scaled by it, no step overshoots.
    response = np.linalg.pinv(np.array([value or 0.0 for value in row]).reshape(len(domains), -1))
    rate = F.lit(1.0)
    goal, left = None, np.inf
    for _ in range(MOST_STEPS):
        totals = np.array([value or 0.0 for value in judged.agg(*(F.sum(rate * w) for w in weighted)).first()])
        if goal is None:
            goal = wanted_tokens(totals, share, bounded, tokens)
        before, left = left, np.abs(totals - goal).sum()
        if left <= _CLOSE * goal.sum() or left > 0.99 * before:
            break  # met, or as near as rates that aren't negative come
        # A document's rate falls by its part in the gradient, but not below nothing.
        step = sum((c * float(s) for c, s in zip(chance, response @ (totals - goal), strict=True)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - step)
    even = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))
    return judged.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + even).cast("int"))


def take_mixture(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents, each as often as ``copies`` says, with their columns as they are."""
    often = mixed.select(key, "copies").where("copies > 0").dropDuplicates([key]).withColumnRenamed("copies", "_copies")
    repeated = docs.join(often, key).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(*docs.columns)
