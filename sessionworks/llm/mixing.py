"""Mixing documents to target weights when their domain is only known by probability.

A classifier learned from labelled documents gives every document its
probabilities of belonging to each domain. Each document then gets a rate, the
number of times to use it, such that the expected tokens of every domain come
to their target. Of all rates that do, those nearest to an equal one are taken:
a least-squares problem with bounds.

It is solved by projected gradient steps. A rate depends on the document's
probabilities and on one number per domain, its pull. Every step sums the
expected tokens over all documents in Spark and moves the pulls along the
gradient, scaled by how the domains overlap, which needs few steps.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionworks.llm.labelled import labelled_texts
from sessionworks.llm.rows import join_rows
from sessionworks.operators.components import checkpointed

#: Labelled documents of a domain to learn from, at most.
DOCS_PER_DOMAIN = 3_000
WORD_FEATURES = 1 << 12
#: Most steps, and how near to its target, relative to its tokens, a domain has to come.
ROUNDS = 40
TOLERANCE = 1e-3
#: With a bound on rates, how far the total stays from the one at which the bound alone would decide, since domains overlap.
HEADROOM = 1.1


def _features(docs: DataFrame) -> DataFrame:
    """``docs`` with ``tokens``, its number of words, and ``features``: its words, hashed, and the shape of its text."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    length = F.greatest(F.length(text), F.lit(1))

    def share(characters: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, characters, "")) / length

    shapes = {
        "capitals": share("[A-Z]+"),
        "signs": share(r"[!#$%&*+/<=>@\[\]^_{|}~]+"),
        "digits": share("[0-9]+"),
        "variety": F.size(F.array_distinct("words")) / F.greatest(F.size("words"), F.lit(1)),
    }
    counted = docs.withColumn("words", words).withColumns({"tokens": F.size("words").cast("long"), **shapes})
    hashed = HashingTF(numFeatures=WORD_FEATURES, binary=True, inputCol="words", outputCol="hashed").transform(counted)
    assembler = VectorAssembler(inputCols=["hashed", *shapes], outputCol="features")
    return assembler.transform(hashed).drop("words", "hashed", *shapes)


def domain_probabilities(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``(doc_id, text_hash, tokens, probabilities)`` for every row of ``docs``, in the order of ``domains``.

    Learns from at most ``DOCS_PER_DOMAIN`` rows ``(doc_id, domain)`` of
    ``labelled`` for each domain, chosen by a hash of the id. A domain without
    a labelled document has probability 0; without any, all are equally likely.
    """
    numbers = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    labels = labelled.where(F.col("domain").isin(domains)).select("doc_id", numbers.cast("double").alias("domain_no"))
    sample = _features(labelled_texts(docs, labels, DOCS_PER_DOMAIN)).select("features", F.col("label").alias("domain_no")).persist()
    # The sample holds as many documents of a rare domain as of a common one; weights restore their proportions.
    sampled, totals = (dict(map(tuple, x.groupBy("domain_no").count().collect())) for x in (sample, labels))
    known = sorted(map(int, sampled))
    rows = _features(docs.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))).select("doc_id", "text_hash", "tokens", "features")
    if len(known) < 2:
        sure = [1.0 / len(domains) if not known else float(i in known) for i in range(len(domains))]
        found = F.array(*map(F.lit, sure))
    else:
        weights = F.array(*[F.lit(totals[float(i)] / sampled[float(i)] if i in known else 0.0) for i in range(len(domains))])
        weighted = sample.withColumn("weight", F.get(weights, F.col("domain_no").cast("int")))
        classifier = LogisticRegression(labelCol="domain_no", weightCol="weight", family="multinomial", regParam=0.01, maxIter=25)
        model = classifier.fit(weighted)
        rows = model.transform(rows)
        given = vector_to_array("probability")
        found = F.array(*[F.get(given, F.lit(i)) if i in known else F.lit(0.0) for i in range(len(domains))])
    sample.unpersist()
    return rows.select("doc_id", "text_hash", "tokens", found.alias("probabilities"))


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], min_rate: float = 0.0, max_rate: float = math.inf
) -> DataFrame:
    """``(doc_id, text_hash, tokens, probabilities, rate)`` for every row of ``docs``.

    ``weights`` gives each domain's share of the expected tokens. Their total
    stays what it is, unless the bounds on rates make that impossible; it then
    grows or shrinks as far as they require. Domains nobody belongs to cannot
    reach their target and do not affect the others. If a target stays out of
    reach, a warning says so. NULL and empty texts have no tokens and get a
    rate like any other. A repeated row gets the same rate again.
    ``text_hash`` is Spark's xxhash64 of the text.
    """
    rows = checkpointed(domain_probabilities(docs, labelled, list(weights)))
    have, _ = _expected(rows, F.lit(1.0), len(weights))
    wanted = np.array(list(weights.values()), float) / sum(weights.values())
    present = (have > 0) & (wanted > 0)
    tokens = have.sum()
    if present.any():
        needed = (have / np.where(present, wanted, 1))[present]
        tokens = min(max(tokens, HEADROOM * min_rate * needed.max()), max_rate * needed.min() / HEADROOM if max_rate < math.inf else math.inf)
        tokens = max(tokens, min_rate * have.sum())
    equal = min(max(tokens / have.sum(), min_rate), max_rate) if have.sum() else 1.0
    pull, step, least = np.zeros(len(weights)), np.zeros(len(weights)), math.inf
    for _ in range(ROUNDS):
        now, overlap = _expected(rows, rate_at(pull + step, equal, min_rate, max_rate), len(weights), min_rate, max_rate)
        off = np.where(have > 0, now - tokens * wanted, 0.0)
        error = float(np.max(np.abs(off) / np.maximum(have, 1)))
        if error < least:
            pull, least = pull + step, error
            if error <= TOLERANCE:
                break
            step = np.linalg.lstsq(overlap, off, rcond=1e-9)[0]
        else:
            step = step / 2
    if least > TOLERANCE:
        warnings.warn(f"the mix is off its targets by up to {least:.1%} of a domain's tokens", stacklevel=2)
    return rows.withColumn("rate", rate_at(pull, equal, min_rate, max_rate))


def rate_at(pull: np.ndarray, equal: float, min_rate: float, max_rate: float) -> Column:
    """The rate of a row with ``probabilities``: an ``equal`` one, less the ``pull`` of its domains, within the bounds."""
    pulls = F.array(*[F.lit(float(x)) for x in pull])
    pulled = F.aggregate(F.zip_with("probabilities", pulls, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)
    return F.least(F.greatest(F.lit(equal) - pulled, F.lit(float(min_rate))), F.lit(float(max_rate)))


def _expected(
    rows: DataFrame, rate: Column, domains: int, min_rate: float = 0.0, max_rate: float = math.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens of each domain, and how they fall with each domain's pull: rows at a bound do not move."""
    p = [F.get("probabilities", F.lit(i)) for i in range(domains)]
    placed = rows.withColumn("used", rate)
    moves = F.when((F.col("used") > min_rate) & (F.col("used") < max_rate), F.col("tokens")).otherwise(0)
    sums = [F.sum(F.col("tokens") * F.col("used") * p[i]) for i in range(domains)]
    pairs = [(i, j) for i in range(domains) for j in range(i + 1)]
    sums += [F.sum(moves * p[i] * p[j]) for i, j in pairs]
    found = [float(x or 0.0) for x in placed.agg(*[s.alias(f"s{n}") for n, s in enumerate(sums)]).first()]
    overlap = np.zeros((domains, domains))
    for (i, j), x in zip(pairs, found[domains:], strict=True):
        overlap[i, j] = overlap[j, i] = x
    return np.array(found[:domains]), overlap


def mixed(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as their rate says: its whole part, and once more with the rest as probability.

    The choice depends on the document alone, so a repeated run takes the same rows.
    """
    chance = F.pmod(F.xxhash64("text_hash", "doc_id"), F.lit(1 << 30)) / (1 << 30)
    times = F.floor(F.col("rate") + chance).cast("int")
    chosen = rates.select("doc_id", "text_hash", times.alias("times")).distinct()
    return join_rows(docs, chosen.select("doc_id", "text_hash", F.explode(F.array_repeat(F.lit(1), F.col("times")))), "inner")
