"""Document rates that bring a corpus to target domain weights.

A naive Bayes classifier, fitted on a table of labelled documents, gives each document a
posterior over the domains, so documents of unknown or mixed domain count in part. Nonnegative
rates are then fitted so that the expected tokens of every domain match its target. Everything
runs as DataFrame expressions; the driver only ever sees sums per domain.
"""

from __future__ import annotations

import json
import math
import warnings
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpatterns.llm.samples import smallest_hashes
from sparkpatterns.llm.scratch import written
from sparkpatterns.sources.tables import read_table

#: Hashed word features of the classifier.
FEATURES = 4096
#: Labelled documents that the classifier is fitted on.
MAX_LABELLED = 5_000
#: Words of one text are not independent: their evidence is averaged and counted as that of this many words.
EVIDENCE = 8
#: Rates are fitted until each domain's total is this close to its target, relative to the target.
TOLERANCE = 1e-6
STEPS = 200
#: Totals that move less than this in a step, relative to the domain's size, have settled.
STILL = 1e-9
#: A fit that ends further from a target than this, relative to it, gives a warning.
MISS = 0.01
ROOM = 0.02
#: The domain of documents that belong to no weighted domain.
OTHER = "other"
#: The log prior of a domain without samples.
NEVER = -1e6
#: Target shares of the corpus' tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def _features(text: str = "text") -> Column:
    """Hashed features of the words of a text; NULL and blank texts have none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(FEATURES)))


def fit_domains(labelled: DataFrame, domains: list[str], most: int = MAX_LABELLED) -> tuple[list[float], list[list[float]]]:
    """Log priors and log word likelihoods per domain from ``labelled`` (text, domain).

    At most ``most`` rows are used, those with the smallest hashes of their text. The counts
    that reach the driver are one per domain and feature. Domains without samples get no share of
    any text; without any sample, all get the same.
    """
    known = labelled.where(F.col("domain").isin(domains)).select("text", "domain")
    sample = smallest_hashes(known, most, "text", "domain")
    counts = (
        sample.select("domain", F.explode(_features()).alias("feature")).groupBy("domain", "feature").count().collect()
    )
    table = {d: [0.5] * FEATURES for d in domains}
    for r in counts:
        table[r["domain"]][r["feature"]] += r["count"]
    total = {d: sum(table[d]) for d in domains}
    sampled = {r["domain"] for r in counts}
    return (
        [math.log(total[d] / sum(total.values())) if d in sampled or not sampled else NEVER for d in domains],
        [[round(math.log(x / total[d]), 4) for x in table[d]] for d in domains],
    )


def domain_posteriors(docs: DataFrame, domains: list[str], model: tuple[list[float], list[list[float]]]) -> DataFrame:
    """``docs`` (text, ..) with ``tokens``, the number of words, and ``posterior``, an array in the
    order of ``domains``. A text without words gets the priors and no tokens."""
    priors, tables = model
    # a JSON literal is parsed once, when the plan is optimised
    weights = [F.from_json(F.lit(json.dumps(t)), "array<double>") for t in tables]
    staged = docs.withColumn("_features", _features()).withColumn("tokens", F.size("_features").cast("long"))

    def evidence(table: Column) -> Column:
        total = F.aggregate("_features", F.lit(0.0), lambda s, f: s + F.get(table, f))
        return total * EVIDENCE / F.greatest("tokens", F.lit(EVIDENCE))

    # no evidence outweighs the prior of a domain without samples
    scores = [F.lit(prior) if prior == NEVER else F.lit(prior) + evidence(table) for prior, table in zip(priors, weights)]
    staged = staged.withColumn("_scores", F.array(*scores)).withColumn("_top", F.array_max("_scores"))
    staged = staged.withColumn("_scores", F.transform("_scores", lambda s: F.exp(s - F.col("_top"))))
    total = F.aggregate("_scores", F.lit(0.0), lambda a, b: a + b)
    return staged.withColumn("posterior", F.transform("_scores", lambda s: s / total)).drop("_features", "_scores", "_top")


def fit_rates(docs: DataFrame, weights: Mapping[str, float]) -> Column:
    """The rate of each row of ``docs`` (tokens, posterior), as an expression over these columns.
    Posteriors are in the order of ``weights``, with ``OTHER`` last.

    Projected gradient descent on the squared relative gaps between the domains' expected
    tokens and their targets, from rates of one. With each domain scaled by its size and each
    document by its tokens, a step of one is stable, and a document's rate depends on its
    posterior alone. One small aggregate runs per step.

    The target total is the smallest for which no domain has to shrink, and ``ROOM`` more for
    documents between domains, so scarce domains are repeated and nothing is thrown away. ``OTHER``
    has no weight and keeps its size. Texts that all look alike may not allow every target; then
    the rates come as close as they can, and a warning names the domains that miss theirs.
    """
    names = list(weights)
    share = [weights[d] / sum(weights.values()) for d in names]
    p = [F.get("posterior", F.lit(k)) for k in range(len(names) + 1)]

    def totals(rate: Column) -> list[float]:
        row = docs.agg(*[F.coalesce(F.sum(F.col("tokens") * q * rate), F.lit(0.0)) for q in p]).first()
        return list(row)

    size = now = totals(F.lit(1.0))
    if not sum(size):
        return F.lit(1.0)
    goal = (1 + ROOM) * max(s / w for s, w in zip(size, share) if w > 0)
    target = [*(goal * w for w in share), (1 + ROOM) * size[-1]]
    steps: list[list[float]] = []

    def stepped(rate: Column, gaps: Column) -> Column:
        moves = [q * F.get(gaps, F.lit(k)) for k, q in enumerate(p)]
        return F.greatest(F.lit(0.0), rate - sum(moves[1:], moves[0]))

    rate = F.lit(1.0)
    while len(steps) < STEPS and any(s and abs(x - t) > TOLERANCE * max(t, 1.0) for x, t, s in zip(now, target, size)):
        steps.append([(x - t) / s if s else 0.0 for x, t, s in zip(now, target, size)])
        rate = F.aggregate(F.from_json(F.lit(json.dumps(steps)), "array<array<double>>"), F.lit(1.0), stepped)
        last, now = now, totals(rate)
        if all(abs(x - y) <= STILL * s for x, y, s in zip(last, now, size)):
            break  # as close as these posteriors allow
    missed = [d for d, x, t, s in zip([*names, OTHER], now, target, size) if s and abs(x - t) > MISS * max(t, 1.0)]
    if missed:
        warnings.warn(f"no rates found that bring these domains to their weights: {', '.join(missed)}", stacklevel=2)
    return rate


class Mixture(NamedTuple):
    """A fitted mixture: the domains, their classifier and the rate as an expression over posteriors."""

    domains: list[str]
    classifier: tuple[list[float], list[list[float]]]
    rate: Column

    def apply(self, docs: DataFrame) -> DataFrame:
        """``docs`` (doc_id, text, ..) with ``tokens``, ``posterior``, ``rate`` and ``copies``, the
        whole number of times to use the document.

        Copies are the rate rounded up or down by a hash of id and text, so that they equal the
        rates on average and repeat from run to run. Rows without an id or text, and repeated
        rows, are treated like any other.
        """
        toss = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
        return (
            domain_posteriors(docs, self.domains, self.classifier)
            .withColumn("rate", self.rate)
            .withColumn("copies", F.floor(F.col("rate") + toss).cast("int"))
        )


def fit_mixture(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float]) -> Mixture:
    """Fit the domain classifier on ``labelled`` (text, domain) and the rates on ``docs`` (text).

    All samples of domains without a weight stand for one more domain, ``OTHER``.
    """
    names = [*weights, OTHER]
    labelled = labelled.where("domain is not null").withColumn(
        "domain", F.when(F.col("domain").isin(list(weights)), F.col("domain")).otherwise(OTHER)
    )
    classifier = fit_domains(labelled, names)
    scored = domain_posteriors(docs.select("text"), names, classifier).select("tokens", "posterior")
    return Mixture(names, classifier, fit_rates(written(scored, "posteriors"), weights))


def language_samples(docs: DataFrame) -> DataFrame:
    """Documents whose language is known, as labelled samples."""
    return docs.where("lang is not null").select("text", F.col("lang").alias("domain"))


def document_mixing(spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None) -> DataFrame:
    """How often to use each document for the target language weights, with its language posteriors."""
    docs = read_table(spark, data_dir, "documents")
    mixture = fit_mixture(docs, language_samples(docs), weights or LANGUAGE_WEIGHTS)
    posterior = [F.get("posterior", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(mixture.domains)]
    return mixture.apply(docs.select("doc_id", "text")).select("doc_id", "tokens", *posterior, "rate", "copies")
