"""Mixing a corpus to target token weights per domain.

Domains are soft: a classifier trained on labelled documents gives each document a
probability per domain. Nonnegative document rates, the expected copies of each document in
the mixture, then make the expected domain token totals match the targets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.llm.common import free_name, staged, word_count

DOMAINS = ("good", "poor", "toxic")
# Share of the mixture's tokens; the anchor domain keeps its own token total.
TARGETS = {"good": 0.9, "poor": 0.08, "toxic": 0.02}
ANCHOR = "good"


def domain_of(quality: Column, toxic: Column) -> Column:
    """Index in DOMAINS of a labelled document; null where the labels don't tell."""
    return F.when(toxic == 1, 2).when(toxic.isNull(), None).when(quality == 1, 0).when(quality == 0, 1).cast("double")


def _tokens(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``domain, tokens`` of at most ``max_rows`` labelled documents.

    The rows are those with the smallest hashes of their doc_id, so the sample doesn't
    depend on the tables' layout.
    """
    known = labels.select(F.col("doc_id").alias("label_id"), domain_of(F.col("quality"), F.col("toxic")).alias("domain"))
    known = known.where("domain IS NOT NULL AND label_id IS NOT NULL").join(docs.select(F.col("doc_id").alias("label_id")), "label_id", "left_semi")
    known = known.orderBy(F.xxhash64("label_id"), "label_id").limit(max_rows)
    rows = docs.join(F.broadcast(known), docs["doc_id"] == F.col("label_id")).select("domain", _tokens(docs["text"]).alias("tokens"))
    return staged(rows, "domain-training")


def fit_domains(rows: DataFrame, n_features: int = 1 << 14) -> PipelineModel:
    """Multinomial logistic regression on the hashed words of ``training_rows``."""
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="counts", numFeatures=n_features),
            Normalizer(inputCol="counts", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="domain", family="multinomial", regParam=1e-4, maxIter=40),
        ]
    ).fit(rows)


def _rate(posterior: Column, steps: Sequence[Sequence[float]]) -> Column:
    """A document's rate after the gradient steps so far: start at 1, move, cut at 0, repeat."""
    if not steps:
        return F.lit(1.0)
    history = F.lit([[float(x) for x in step] for step in steps])

    def move(rate: Column, step: Column) -> Column:
        slope = sum((posterior[k] * step[k] for k in range(1, len(steps[0]))), posterior[0] * step[0])
        return F.greatest(F.lit(0.0), rate - slope)

    return F.aggregate(history, F.lit(1.0), move)


def fit_rates(scored: DataFrame, shares: Sequence[float], anchor: int, tolerance: float = 1e-3) -> list[list[float]]:
    """Projected-gradient steps towards the token totals, for rows of ``n_tokens, posterior``.

    Minimises the squared gaps between expected and target totals, each relative to the domain's
    present total; with that scale a full gradient step never overshoots. Steps end once the totals are within ``tolerance`` of the targets, or
    no longer move, where no nonnegative rates come nearer. Rows with equal posteriors get equal
    rates, so they are summed once and each step reads those sums.
    """
    k = len(shares)
    cells = staged(scored.groupBy("posterior").agg(F.sum("n_tokens").cast("double").alias("n_tokens")), "mixing-cells")
    steps: list[list[float]] = []

    def totals() -> list[float]:
        rate = _rate(F.col("posterior"), steps)
        row = cells.agg(*[F.sum(F.col("n_tokens") * rate * F.col("posterior")[i]).alias(f"t{i}") for i in range(k)]).first()
        return [x or 0.0 for x in row]

    present = totals()
    targets = [present[anchor] * s / shares[anchor] for s in shares]
    now, moved = present, True
    while moved and any(abs(a - t) > tolerance * max(t, 1.0) for a, t in zip(now, targets) if t or a):
        steps.append([(a - t) / p if p > 0 else 0.0 for a, t, p in zip(now, targets, present)])
        before, now = now, totals()
        moved = any(abs(a - b) > 1e-4 * max(t, 1.0) for a, b, t in zip(now, before, targets))
    return steps


def mixture_rates(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, anchor: str = ANCHOR, keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``n_tokens``, ``posterior`` (per DOMAINS) and ``rate``, the expected copies in the mixture.

    Posteriors are rounded to hundredths. Null and empty texts have no tokens and no effect on totals. Repeated
    rows count each time. A domain without any tokens can't be filled and is
    left out. Without labelled documents of two domains at least, every rate is 1 and the posterior null. Columns of ``docs`` named like
    an added column keep their name, and the added one gets an underscore.
    """
    keep = list(keep or docs.columns)
    tokens, posterior, rate = (free_name(docs, c) for c in ("n_tokens", "posterior", "rate"))
    training = training_rows(docs, labels)
    if training.select("domain").distinct().count() < 2:
        unknown = {posterior: F.lit(None).cast("array<double>"), rate: F.lit(1.0)}
        return docs.withColumns({tokens: word_count(F.col("text"))} | unknown).select(*keep, tokens, posterior, rate)
    model = fit_domains(training)
    work = docs.select(F.struct(*keep).alias("row"), word_count(F.col("text")).alias("n_tokens"), _tokens(F.col("text")).alias("tokens"))
    scores = F.transform(vector_to_array("probability"), lambda p: F.round(p, 2))
    missing = F.array_repeat(F.lit(0.0), len(DOMAINS))
    scored = model.transform(work).select("row", "n_tokens", F.slice(F.concat(scores, missing), 1, len(DOMAINS)).alias("posterior"))
    scored = staged(scored, "mixing-scores")
    steps = fit_rates(scored, [targets[d] for d in DOMAINS], DOMAINS.index(anchor))
    return scored.select("row.*", F.col("n_tokens").alias(tokens), F.col("posterior").alias(posterior), _rate(F.col("posterior"), steps).alias(rate))


def draw(rates: DataFrame, rate: str = "rate", key: str = "doc_id") -> DataFrame:
    """Each row as many times as its rate says: the whole part, and one more with the remaining probability.

    The draw hashes the key, so the same document always gets the same number of copies.
    """
    chance = F.pmod(F.xxhash64(F.lit("mixture"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    copies = (F.floor(F.col(rate)) + F.when(chance < F.col(rate) - F.floor(F.col(rate)), 1).otherwise(0)).cast("int")
    copy = free_name(rates, "copy")
    return rates.where(copies > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).drop(copy)
