"""Mixing documents so that the domains' token totals meet target weights.

A document belongs to each domain to a degree. A classifier fitted on rows with a
known domain predicts these posteriors from hashed words. Non-negative rates, one
for each document, are then fitted by projected gradient descent on the squared
gap between expected and wanted token totals. A step needs only the domains'
totals, and a document's rate follows from its posteriors and the steps so far,
so every step is one aggregation over a narrow table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinigrid.llm.staging import stage

#: Rows with a known domain that the classifier is fitted on, at most.
MAX_TRAINING_ROWS = 5_000
WORD_BUCKETS = 1 << 10
#: Fitting ends when no domain's share of all tokens is further than this from its target.
TOLERANCE = 1e-4
MAX_STEPS = 40
#: Targets of the registered job are proportional to a domain's own share to this power.
SMOOTHING = 0.8


def _words(text: str) -> Column:
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+")


def fit_domains(docs: DataFrame, domain: str, text: str = "text", key: str = "doc_id", max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel | None:
    """A classifier of ``domain`` fitted on at most ``max_rows`` rows that carry one (those with the smallest key hash).

    Without any such row there is nothing to fit, and the result is None.
    """
    known = docs.where(F.col(domain).isNotNull()).select(F.col(domain).cast("string").alias("domain"), key, text)
    keys = known.select(key).orderBy(F.xxhash64(key), key).limit(max_rows).distinct()
    sample = stage(known.join(F.broadcast(keys), key).select("domain", _words(text).alias("words")), "domain-sample")
    if sample.isEmpty():
        return None
    steps = [
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_BUCKETS),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(maxIter=30, regParam=1e-3, family="multinomial"),
    ]
    return Pipeline(stages=steps).fit(sample)


def domain_names(model: PipelineModel) -> list[str]:
    """The domains, in the order of the posteriors."""
    return list(model.stages[0].labels)


def with_posteriors(rows: DataFrame, model: PipelineModel, text: str = "text") -> DataFrame:
    """``rows`` with their number of words as ``tokens`` and ``posteriors`` (array of double, one for each domain).

    A null or empty text has no tokens.
    """
    counted, weighted, classifier = model.stages[1:]
    scored = classifier.transform(weighted.transform(counted.transform(rows.withColumn("words", _words(text)))))
    tokens = F.size(F.filter("words", lambda w: w != "")).cast("double")
    return scored.select(*rows.columns, tokens.alias("tokens"), vector_to_array("probability").alias("posteriors"))


def rate(steps: list[list[float]]) -> Column:
    """The rate of a row with ``posteriors`` after the given steps: from 1, moved and cut off at 0 each time."""
    value = F.lit(1.0)
    for step in steps:
        move = sum((F.col("posteriors")[i] * F.lit(s) for i, s in enumerate(step)), F.lit(0.0))
        value = F.greatest(F.lit(0.0), value - move)
    return value


def token_totals(members: DataFrame, n: int, of_rate: Column | None = None) -> list[float]:
    """Expected tokens of each of ``n`` domains, with every document at the given rate (1 if none)."""
    weight = F.col("tokens") * (F.lit(1.0) if of_rate is None else of_rate)
    sums = [F.sum(weight * F.col("posteriors")[i]).alias(f"d{i}") for i in range(n)]
    return [total or 0.0 for total in members.agg(*sums).first()]


def fit_rates(members: DataFrame, targets: list[float]) -> list[list[float]]:
    """The descent steps that give ``members`` (tokens, posteriors) the rates that meet ``targets``.

    ``targets`` are the domains' wanted shares of all tokens, in posterior
    order; the total stays as it is. A domain without tokens cannot be raised
    and is left out. Equal documents get equal rates; an empty table needs no step.
    """
    own = token_totals(members, len(targets))
    everything = sum(own) or 1.0
    reachable = sum(t for t, o in zip(targets, own) if o > 0) or 1.0
    own = [o / everything for o in own]
    wanted = [t / reachable if o > 0 else 0.0 for t, o in zip(targets, own)]
    steps: list[list[float]] = []
    now = own
    while len(steps) < MAX_STEPS and max((abs(a - b) for a, b in zip(now, wanted)), default=0.0) > TOLERANCE:
        # The gradient, scaled by each domain's own size so that small domains move as fast as large ones.
        steps.append([(a - b) / o if o > 0 else 0.0 for a, b, o in zip(now, wanted, own)])
        now = [total / everything for total in token_totals(members, len(targets), rate(steps))]
    return steps


def smoothed_targets(members: DataFrame, n: int, power: float = SMOOTHING) -> list[float]:
    """Shares proportional to each domain's expected tokens to ``power``: below 1, small domains gain."""
    raised = [total**power if total > 0 else 0.0 for total in token_totals(members, n)]
    return [r / (sum(raised) or 1.0) for r in raised]


def copies(steps: list[list[float]], key: str) -> Column:
    """How often a row is drawn: the whole part of its rate, and once more with the probability of the rest, by the hash of its key.

    A row with a rate of 1 or more is never lost, and the expected token totals are the fitted ones.
    """
    draw = F.pmod(F.xxhash64(F.lit("mix"), F.col(key)), F.lit(1 << 31)) / F.lit(float(1 << 31))
    whole = F.floor(rate(steps))
    return (whole + (draw < rate(steps) - whole).cast("int")).cast("int")


def mix_documents(docs: DataFrame, domain: str, targets: dict[str, float] | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, columns as they were, drawn so that the domains' token totals are in the target shares.

    The total stays about as it is: rows of domains that gain may come several times.
    Without ``targets`` they are the smoothed own shares. A domain that ``targets`` does not name gets none.
    Where no row carries a domain, all rows stay.
    """
    model = fit_domains(docs, domain, text, key)
    if model is None:
        return docs
    packed = docs.select(F.col(text).alias("text"), F.col(key).alias("key"), F.struct(*docs.columns).alias("row"))
    members = stage(with_posteriors(packed.select("key", "text"), model).drop("text"), "mixing")
    names = domain_names(model)
    wanted = smoothed_targets(members, len(names)) if targets is None else [targets.get(d, 0.0) for d in names]
    drawn = with_posteriors(packed, model).select("row", copies(fit_rates(members, wanted), "key").alias("copies"))
    return drawn.select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("row.*")


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its tokens, its posterior for each language, the fitted rate, whether it is drawn and how often."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_domains(docs, "lang")
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("map<string,double>").alias("posteriors"), F.lit(0.0).alias("tokens"), F.lit(1.0).alias("rate"), F.lit(True).alias("drawn"), F.lit(1).alias("copies"))
    members = stage(with_posteriors(docs.select("doc_id", "text"), model).drop("text"), "mixing")
    names = domain_names(model)
    steps = fit_rates(members, smoothed_targets(members, len(names)))
    labelled = F.map_from_arrays(F.array(*map(F.lit, names)), F.col("posteriors"))
    often = copies(steps, "doc_id")
    return members.select(
        "doc_id", labelled.alias("posteriors"), "tokens", rate(steps).alias("rate"), (often > 0).alias("drawn"), often.alias("copies")
    )
