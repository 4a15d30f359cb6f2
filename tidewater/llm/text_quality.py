"""Quality scores from supervised subword embeddings.

A text is the average of learned vectors of its hashed words, word pairs and
character runs, followed by a softmax layer; both are trained by stochastic
gradient descent in numpy on a bounded sample of labelled texts.  For two
classes the score depends on one number per vector, its product with the
output layer, so executors look up and average single numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables, text_arrays

THRESHOLD = 0.5
MAX_PER_CLASS = 1500      # labelled texts of each class that the fit may use
BUCKETS = 1 << 18         # hashed vectors
DIMENSIONS = 8
RUN_BYTES = (2, 3, 4)     # lengths of the character runs
EPOCHS, BATCH, RATE = 8, 64, 0.5

_SHIFT = np.uint64(64 - 18)
_REPEATED = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class QualityModel:
    """Contribution of every bucket to the logit of a good text, and the bias."""

    contributions: np.ndarray
    bias: float


def _token_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the tokens between white space, punctuation included."""
    inside = data > 0x20
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _within_texts(runs: np.ndarray, begin: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` items that lie in one text, given where each text's items begin."""
    whole = np.arange(len(runs)) + size <= np.repeat(begin[1:], np.diff(begin))[:len(runs)]
    return runs[whole], np.concatenate([[0], np.cumsum(whole), [whole.sum()] * size])[begin]


def subwords(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of a slice of texts by kind, each with the first one of every text.

    Kinds are words, pairs of neighbouring words (where a word that repeats the
    one before counts as a sign of its own), and character runs.
    """
    if not len(data):
        return []
    starts, ends = _token_starts(data, offsets)
    begin = text_arrays.row_counts(starts, offsets)
    tokens = text_arrays.span_hashes(data, starts, ends, text_arrays.CASED_BYTES)
    kinds = [(tokens, begin)]
    if len(tokens) > 1:
        pairs = np.where(tokens[1:] == tokens[:-1], _REPEATED,
                         text_arrays.mix(tokens[1:] * np.uint64(31) + tokens[:-1]))
        kinds.append(_within_texts(pairs, begin, 2))
    codes = text_arrays.CASED_BYTES[data]
    for size in RUN_BYTES:
        kinds.append(_within_texts(text_arrays.window_hashes(codes, size) + np.uint64(size), offsets, size))
    return [(((hashes * np.uint64(0x9E3779B97F4A7C15)) >> _SHIFT).astype(np.int32), rows)
            for hashes, rows in kinds]


def _bucket_counts(batches):
    """Distinct buckets of each text with their counts."""
    for batch in batches:
        buckets, counts = [], []
        for _, data, offsets in text_arrays.byte_slices(batch.column("text")):
            kinds = subwords(data, offsets)
            for i in range(len(offsets) - 1):
                own = [found[rows[i]:rows[i + 1]] for found, rows in kinds]
                found, n = np.unique(np.concatenate(own) if own else np.zeros(0, np.int32),
                                     return_counts=True)
                buckets.append(found.astype(np.int32).tobytes())
                counts.append(n.astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("quality"), pa.array(buckets, pa.binary()), pa.array(counts, pa.binary())],
            ["quality", "buckets", "counts"])


def fit(texts: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray) -> QualityModel:
    """Train vectors and softmax on texts given as (buckets, counts).

    With fewer than two classes every text scores one half.
    """
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    random = np.random.default_rng(1)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.zeros(2, np.float32)
    texts = [(buckets, counts / max(1.0, counts.sum())) for buckets, counts in texts]
    classes = np.stack([~good, good], 1).astype(np.float32)
    balance = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean())).astype(np.float32)
    steps = EPOCHS * -(-len(texts) // BATCH)
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            chosen = order[start:start + BATCH]
            rate = RATE * (1 - step / steps)
            step += 1
            means = np.stack([texts[i][1] @ vectors[texts[i][0]] for i in chosen])
            logits = means @ output + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - classes[chosen]) * balance[chosen, None]
            back = error @ output.T
            output -= rate * means.T @ error / len(chosen) * DIMENSIONS
            bias -= rate * error.mean(0)
            for i, slope in zip(chosen, back):
                # Each vector moves by its share of the text.
                vectors[texts[i][0]] -= rate * DIMENSIONS * texts[i][1][:, None] * slope
    direction = output[:, 1] - output[:, 0]
    return QualityModel((vectors @ direction).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels(doc_id, quality)`` and the texts of ``docs(doc_id, text)``.

    At most :data:`MAX_PER_CLASS` texts of each class are used, chosen by the
    hash of their id.  Null labels and labels without a document are ignored.
    """
    labels = labels.select("doc_id", "quality").where("quality in (0, 1)")
    wanted = [tables.sample_ids(labels.where(F.col("quality") == q), "doc_id", MAX_PER_CLASS)
              .withColumn("quality", F.lit(q)) for q in (0, 1)]
    rows = (docs.select("doc_id", "text").join(wanted[0].unionByName(wanted[1]), "doc_id")
            .select("quality", "text")
            .mapInArrow(_bucket_counts, "quality int, buckets binary, counts binary").toArrow().to_pylist())
    # Texts arrive in task order; training must not depend on it.
    rows.sort(key=lambda r: (r["quality"], r["buckets"], r["counts"]))
    return fit([(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["counts"], np.float32))
                for r in rows], np.array([r["quality"] == 1 for r in rows], bool))


def quality(text: Column, model: QualityModel) -> Column:
    """Score of a text from 0 to 1; null and empty texts get the score of an average of nothing."""
    contributions, bias = model.contributions, model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = np.full(len(texts), bias)
        for row, data, offsets in text_arrays.byte_slices(texts):
            total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for buckets, rows in subwords(data, offsets):
                # Added up text by text, so that a score never depends on the texts around it.
                text_of = np.repeat(np.arange(len(count)), np.diff(rows))
                total += np.bincount(text_of, contributions[buckets], len(count))
                count += np.diff(rows)
            logits[row:row + len(count)] += total / np.maximum(count, 1)
        return pa.array(1 / (1 + np.exp(-logits)))

    return score(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model that never saw the held-out labels."""
    docs = tables.read(spark, data_dir, "documents", "doc_id", "text")
    labels = tables.read(spark, data_dir, "labels", "doc_id", "quality")
    model = train(docs, labels.where(~tables.held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", tables.held_out(F.col("doc_id")).alias("held_out"),
                         quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
