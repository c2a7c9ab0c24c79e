"""Quality classifier: learned vectors of hashed words and character n-grams, averaged over a document.

Training is stochastic gradient descent in NumPy on a bounded sample of labelled
rows. The softmax over an average of vectors is linear in them, so for scoring
every bucket's vector folds into one number: its part in the log-odds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clinigrid.llm.arrow_text import chunks, flat_bytes, lower_ascii, mix, sequence_hashes, word_hashes, word_spans

#: Buckets that n-grams are hashed to.
BUCKETS = 1 << 18
#: Labelled rows that a classifier is fitted on, at most.
MAX_TRAINING_ROWS = 6_000
#: Features of training texts held in one block; a text has at most ``BUCKETS``.
FEATURE_BLOCK = 1 << 23
#: Lengths in bytes of the character n-grams.
CHARACTER_NGRAMS = (3, 5)
#: A document counts as good from this score on.
GOOD_FROM = 0.3
#: Most that a training step is enlarged for a document whose n-grams are many and rare.
MAX_STEP_GAIN = 50.0
#: The hash that stands for "the same word again" among word pairs.
_REPEATED = np.uint64(0x51ED270B35AE7F11)


def document_features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram, the buckets in text order and the first of every document (and the end).

    Kinds: words, pairs of adjacent words (a word said twice is one shared
    pair, whatever the word), and character n-grams.
    """
    starts, ends, first = word_spans(data, bounds)
    words = word_hashes(lower_ascii(data), starts, ends)
    buckets = np.uint64(BUCKETS - 1)
    yield (words & buckets).astype(np.int32), first
    pairs = np.where(words[1:] == words[:-1], _REPEATED, sequence_hashes(words, 2)) if len(words) > 1 else words[:0]
    counts = np.maximum(np.diff(first) - 1, 0)
    inner = np.ones(len(pairs), bool)
    borders = first[1:-1] - 1
    inner[borders[(borders >= 0) & (borders < len(pairs))]] = False
    yield (pairs[inner] & buckets).astype(np.int32), np.concatenate([[0], np.cumsum(counts)])
    for n in CHARACTER_NGRAMS:
        code = np.full(max(0, len(data) - n + 1), n, np.uint64)
        for i in range(n):
            code = code << np.uint64(8) | data[i : len(code) + i]
        last = np.repeat(bounds[1:], np.diff(bounds))[: len(code)]
        inside = np.arange(len(code)) + n <= last
        counts = np.maximum(np.diff(bounds) - n + 1, 0)
        yield (mix(code[inside]) & buckets).astype(np.int32), np.concatenate([[0], np.cumsum(counts)])


@dataclass(frozen=True)
class QualityModel:
    """``weights`` holds each bucket's part in the log-odds of the good class."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of the good class for each text; a text without n-grams gets that of the bias."""
        total, count = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
        for buckets, first in document_features(data, bounds):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            total += sums[first[1:]] - sums[first[:-1]]
            count += np.diff(first)
        return 1.0 / (1.0 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def _training_features(texts: Iterable[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's buckets and their shares of its n-grams, as slices of a few large blocks that are freed whole."""
    documents, used, block = [], 0, (np.empty(0, np.int32), np.empty(0, np.float32))
    for text in texts:
        data, bounds = flat_bytes(pa.array([text or ""]))
        found = [buckets for buckets, _ in document_features(data, bounds)]
        buckets, counts = np.unique(np.concatenate(found), return_counts=True)
        if used + len(buckets) > len(block[0]):
            used, block = 0, (np.empty(FEATURE_BLOCK, np.int32), np.empty(FEATURE_BLOCK, np.float32))
        own = slice(used, used + len(buckets))
        block[0][own], block[1][own] = buckets, counts / max(1, counts.sum())
        documents.append((block[0][own], block[1][own]))
        used = own.stop
    return documents


def fit(
    texts: Iterable[str | None], labels: list[int], dimensions: int = 8, epochs: int = 6, rate: float = 0.5, seed: int = 7
) -> QualityModel:
    """Train on texts labelled 1 (good) or 0. Without examples of both classes the model always answers their share.

    ``labels`` is read after the last text, so a generator of texts may fill it.
    """
    documents = _training_features(texts)
    target = np.asarray(labels, int)
    share = (target.sum() + 1) / (len(target) + 2)
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    output = rng.normal(0, 1 / dimensions, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(documents)):
            buckets, shares = documents[i]
            hidden = shares @ vectors[buckets]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[target[i]] -= 1
            # Long documents have tiny shares; this keeps the step of the average about the same for all lengths.
            scale = step * min(MAX_STEP_GAIN, 1 / max(float(shares @ shares), 1e-12))
            gradient = output @ error
            output -= step * np.outer(hidden, error)
            bias -= step * 0.1 * error
            vectors[buckets] -= scale * np.outer(shares, gradient)
    towards_good = output[:, 1] - output[:, 0]
    return QualityModel((vectors @ towards_good).astype(np.float32), float(bias[1] - bias[0]))


def fit_on_table(
    docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id",
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, those with the smallest hash of their key.

    One task trains on the sample and keeps n-grams of it, not texts; only the
    finished model reaches the driver. Null labels and null keys are left out.
    """
    labelled = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    chosen = labelled.orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = docs.select(key, text).join(F.broadcast(chosen), key).orderBy(F.xxhash64(key), key, text).limit(max_rows)
    sample = rows.select(F.col(text).alias("text"), F.col("label").cast("int").alias("label"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[int] = []

        def texts() -> Iterator[str | None]:
            for batch in batches:
                for row in range(batch.num_rows):
                    seen.append(batch.column("label")[row].as_py())
                    yield batch.column("text")[row].as_py()

        model = fit(texts(), seen)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])

    fitted = sample.coalesce(1).mapInArrow(train, "weights binary, bias double").first()
    return fit([], []) if fitted is None else QualityModel(np.frombuffer(fitted.weights, np.float32), fitted.bias)


def score_documents(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 (higher is better) in ``into``, replacing a column of that name. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(into)
    schema = StructType([*kept.schema.fields, StructField(into, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            scores = shared.value.scores(*flat_bytes(batch.column(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return kept.mapInArrow(score, schema)


def keep_good_documents(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs``, all columns as they were, without those that score below ``GOOD_FROM`` after fitting on ``labels``."""
    model = fit_on_table(docs, labels, text=text, key=key)
    score = "score"
    while score in docs.columns:
        score += "_"
    return score_documents(docs, model, text, score).where(F.col(score) >= GOOD_FROM).drop(score)


def held_out(key: str = "doc_id") -> F.Column:
    """A fifth of all documents, chosen by the checksum of their key, that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a classifier fitted on the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_on_table(docs, labels.where(~held_out()))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
