"""Supervised subword embeddings for document quality.

Words and character n-grams are hashed into a table of learned vectors; a
document is the average of its vectors and a softmax layer turns it into class
probabilities.  Training is plain stochastic gradient descent in numpy on a
bounded sample.  As averaging and the layer are linear, each vector is folded
into one number before scoring: tasks add up numbers, not vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm import arrays
from quipu.llm.labels import held_out, labelled_sample

BUCKET_BITS = 16
NGRAMS = (2, 4)
DIMENSIONS = 8
EPOCHS = 6
LEARNING_RATE = 0.5
BATCH = 32

#: The training sample: texts per label value, and characters a text may have.
SAMPLE_ROWS = 2500
SAMPLE_CHARS = 20_000


def _features(data: np.ndarray, bounds: np.ndarray):
    """Hashed buckets of the words and n-grams of a chunk, with the bounds of
    each text's; one pair for words and one for each n-gram length."""
    start, end, words = arrays.runs(arrays.PRINTED[data], bounds)
    shift = np.uint64(64 - BUCKET_BITS)
    yield (arrays.span_hashes(arrays.prefix_sums(data), start, end) >> shift).astype(np.int32), words
    for n in NGRAMS:
        grams = np.zeros(max(len(data) - n + 1, 0), np.uint32)
        for k in range(n):
            grams = (grams << np.uint32(8)) | data[k:k + len(grams)]
        grams = ((grams + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        first = np.minimum(bounds[:-1], len(grams))
        yield grams.astype(np.int32), np.stack([first, np.clip(bounds[1:] - n + 1, first, len(grams))])


def _bounds(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (found[0], found[1]) if found.ndim == 2 else (found[:-1], found[1:])


class SubwordClassifier:
    """Two-class model; ``weights`` holds each bucket's share of the log-odds."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias = weights.astype(np.float32), bias

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of class 1 for every text; texts without a feature get the bias."""
        out = [np.zeros(0)]
        for _, data, bounds in arrays.text_chunks(column):
            total, count = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
            for buckets, found in _features(data, bounds):
                first, last = _bounds(found)
                sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
                total += sums[last] - sums[first]
                count += last - first
            out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30))))
        return np.concatenate(out)


def fit(sample: list[tuple[str, int]], prior: float = 0.5, seed: int = 11) -> SubwordClassifier:
    """Trains on (text, 0 or 1) pairs; ``prior`` is the share of class 1 among
    all documents, where the sample has its own."""
    if len({y for _, y in sample}) < 2:
        return SubwordClassifier(np.zeros(1 << BUCKET_BITS), 20.0 if sample and sample[0][1] else 0.0)
    rng = np.random.default_rng(seed)
    texts, rows = pa.array([t for t, _ in sample], pa.large_string()), []
    for _, data, bounds in arrays.text_chunks(texts):
        parts = [(b, *_bounds(f)) for b, f in _features(data, bounds)]
        for k in range(len(bounds) - 1):
            own = np.concatenate([b[first[k]:last[k]] for b, first, last in parts])
            buckets, counts = np.unique(own, return_counts=True)
            rows.append((buckets, (counts / max(len(own), 1)).astype(np.float32)))
    label = np.array([y for _, y in sample], np.int64)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * -(-len(rows) // BATCH)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for k in range(0, len(rows), BATCH):
            batch = order[k:k + BATCH]
            buckets = np.concatenate([rows[i][0] for i in batch])
            shares = np.concatenate([rows[i][1] for i in batch])[:, None]
            starts = np.concatenate([[0], np.cumsum([len(rows[i][0]) for i in batch])[:-1]])
            hidden = np.add.reduceat(vectors[buckets] * shares, starts)
            logits = hidden @ layer + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error = error / error.sum(1, keepdims=True) - np.eye(2, dtype=np.float32)[label[batch]]
            rate = LEARNING_RATE * (1 - step / steps)
            # Averages are small, so vectors learn at a rate of their own.
            back = np.repeat(error @ layer.T, np.diff(np.append(starts, len(buckets))), axis=0) * shares
            for d in range(DIMENSIONS):
                vectors[:, d] -= 20 * rate * np.bincount(buckets, back[:, d], 1 << BUCKET_BITS).astype(np.float32)
            layer -= rate * hidden.T @ error / len(batch) * 20
            bias -= rate * error.mean(0)
            step += 1
    share = min(max(label.mean(), 1e-3), 1 - 1e-3)
    shift = np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return SubwordClassifier(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0] + shift))


def score_texts(docs: DataFrame, model: SubwordClassifier, output: str = "score", text_column: str = "text") -> DataFrame:
    """Adds the model's probability of class 1 as ``output``.

    Null and empty texts get the score of a text without features; every row
    is scored on its own, so repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(column))

    return docs.withColumn(output, score(F.col(text_column)))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    prior = labels.where(~held_out(F.col("doc_id"))).agg(F.avg("quality")).first()[0]
    model = fit(labelled_sample(docs, labels, "quality", SAMPLE_ROWS, SAMPLE_CHARS), min(max(prior or 0.5, 0.01), 0.99))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
