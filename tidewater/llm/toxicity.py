"""Toxicity scores from confirmed toxic texts and unlabelled text.

The classifier is learned by non-negative positive-unlabelled (PU) learning: a
linear model over hashed words and word beginnings is fitted with numpy to

    prior * risk+(positives) + max(0, risk-(unlabelled) - prior * risk-(positives))

where the class prior corrects for the toxic texts hidden among the unlabelled
ones.  Only a bounded sample reaches the driver; scoring runs on executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables, text_arrays

THRESHOLD = 0.7          # a text is toxic from this score on
MAX_POSITIVES = 3000     # confirmed toxic texts that the fit may use
MAX_UNLABELLED = 6000    # unlabelled texts that the fit may use
MAX_CLEAN = 3000         # labelled clean texts used only to place the threshold
PREFIX_BYTES = (4, 5, 6)  # lengths of the word beginnings used besides whole words
MIN_POSITIVES = 3        # a feature must occur in this many toxic texts
MIN_SURPRISE = 6.0       # and exceed its chance frequency by this many standard deviations
STEPS, RATE, DECAY = 400, 0.3, 1e-3

_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted 32-bit feature hashes, their weights, and the bias of the logit."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes (words x kinds) of a slice of texts, and where each text's words begin."""
    starts, ends = text_arrays.word_bounds(data, offsets)
    kinds = [text_arrays.span_hashes(data, starts, ends)]
    for length in PREFIX_BYTES:
        prefix = text_arrays.span_hashes(data, starts, np.minimum(ends, starts + length))
        kinds.append(prefix * np.uint64(2 * length + 1))
    hashes = (np.stack(kinds, 1) >> np.uint64(32)).astype(np.uint32)
    return hashes, text_arrays.row_counts(starts, offsets)


def _distinct_features(batches):
    for batch in batches:
        rows = []
        for _, data, offsets in text_arrays.byte_slices(batch.column("text")):
            hashes, begin = _word_features(data, offsets)
            rows += [np.unique(hashes[a:b]).tobytes() for a, b in zip(begin[:-1], begin[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("kind"), pa.array(rows, pa.binary())], ["kind", "features"])


def fit(positives: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        clean: list[np.ndarray] = ()) -> ToxicityModel:
    """Fit the PU model to the distinct features of each text.

    ``clean`` texts do not train weights: they and the positives place the
    logit whose score equals :data:`THRESHOLD`.  Without positives every text
    scores the prior's side of the threshold, below it.
    """
    nothing = ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -3.0)
    if not positives or not unlabelled:
        return nothing
    found, in_positives = np.unique(np.concatenate(positives), return_counts=True)
    found, in_positives = found[in_positives >= MIN_POSITIVES], in_positives[in_positives >= MIN_POSITIVES]
    if not len(found):
        return nothing

    def occurrences(texts, features):
        """Text number and feature number of every known feature of the texts."""
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        values = np.concatenate(texts) if len(texts) else np.zeros(0, np.uint32)
        at = np.minimum(np.searchsorted(features, values), len(features) - 1)
        known = features[at] == values
        return rows[known], at[known]

    in_unlabelled = np.bincount(occurrences(unlabelled, found)[1], minlength=len(found))
    n_pos, n_unl = len(positives), len(unlabelled)
    rate = (in_positives + in_unlabelled + 1) / (n_pos + n_unl + 2)
    surprise = (in_positives - n_pos * rate) / np.sqrt(n_pos * rate * (1 - rate))
    features = found[surprise > MIN_SURPRISE]
    if not len(features):
        return nothing

    pos, unl = occurrences(positives, features), occurrences(unlabelled, features)
    weights, bias = np.zeros(len(features)), 0.0
    seen_w, seen_b = np.full(len(features), 1e-8), 1e-8

    def logits(at, count):
        return np.bincount(at[0], weights[at[1]], count) + bias

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    for _ in range(STEPS):
        of_pos, of_unl = logits(pos, n_pos), logits(unl, n_unl)
        negative_risk = np.logaddexp(0, of_unl).mean() - prior * np.logaddexp(0, of_pos).mean()
        if negative_risk >= 0:
            slope_pos, slope_unl = np.full(n_pos, -prior / n_pos), sigmoid(of_unl) / n_unl
        else:  # the corrected risk has gone below zero: step back from overfitting
            slope_pos, slope_unl = prior * sigmoid(of_pos) / n_pos, -sigmoid(of_unl) / n_unl
        step = (np.bincount(pos[1], slope_pos[pos[0]], len(features))
                + np.bincount(unl[1], slope_unl[unl[0]], len(features)) + DECAY * weights)
        step_b = slope_pos.sum() + slope_unl.sum()
        seen_w += step * step
        seen_b += step_b * step_b
        weights -= RATE * step / np.sqrt(seen_w)
        bias -= RATE * step_b / np.sqrt(seen_b)

    cut = _best_cut(logits(pos, n_pos), logits(occurrences(list(clean), features), len(clean)))
    return ToxicityModel(features, weights, float(bias - cut + np.log(THRESHOLD / (1 - THRESHOLD))))


def _best_cut(toxic: np.ndarray, clean: np.ndarray) -> float:
    """The logit that splits toxic from clean texts with the fewest errors, mid-gap."""
    if not len(clean):
        return 0.0
    values = np.unique(np.concatenate([toxic, clean]))
    cuts = (values[1:] + values[:-1]) / 2
    if not len(cuts):
        return float(values[0]) + 1.0
    toxic, clean = np.sort(toxic), np.sort(clean)
    errors = np.searchsorted(toxic, cuts) + len(clean) - np.searchsorted(clean, cuts)
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax((values[1:] - values[:-1])[best])]
    return float(cuts[widest])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)`` and the texts of ``docs(doc_id, text)``.

    Uses at most the module's ``MAX_*`` numbers of texts, chosen by the hash of
    their id.  Labels that are null or whose document is missing are ignored.
    """
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null")
    toxic, clean = labels.where("toxic = 1"), labels.where("toxic = 0")
    prior = labels.agg(F.avg("toxic")).first()[0]
    if not prior:
        return fit([], [], 0.0)
    texts = docs.select("doc_id", "text")
    unlabelled = texts.select("doc_id").join(toxic.select("doc_id"), "doc_id", "left_anti")
    wanted = (tables.sample_ids(toxic, "doc_id", MAX_POSITIVES).withColumn("kind", F.lit(1))
              .unionByName(tables.sample_ids(clean, "doc_id", MAX_CLEAN).withColumn("kind", F.lit(2)))
              .unionByName(tables.sample_ids(unlabelled, "doc_id", MAX_UNLABELLED)
                           .withColumn("kind", F.lit(3))))
    sample = (texts.join(wanted, "doc_id").select("kind", "text")
              .mapInArrow(_distinct_features, "kind int, features binary").toArrow())
    kinds = sample.column("kind").to_numpy()
    features = [np.frombuffer(x, np.uint32) for x in sample.column("features").to_pylist()]
    by_kind = [[f for k, f in zip(kinds, features) if k == kind] for kind in (1, 2, 3)]
    # Texts arrive in task order; sums over them must not depend on it.
    positives, clean_texts, others = (sorted(x, key=lambda f: f.tobytes()) for x in by_kind)
    return fit(positives, others, float(prior), clean_texts)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text from 0 to 1; null and empty texts score as a text without toxic words."""
    features, weights, bias = model.features, model.weights, model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        shift = np.uint32(32 - _FILTER_BITS)
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[features >> shift] = True
        logits = np.full(len(texts), bias)
        for row, data, offsets in text_arrays.byte_slices(texts):
            if not len(features):
                break
            hashes, begin = _word_features(data, offsets)
            word, kind = np.nonzero(maybe[hashes >> shift])
            values = hashes[word, kind]
            at = np.minimum(np.searchsorted(features, values), len(features) - 1)
            known = features[at] == values
            text_no = np.searchsorted(begin, word[known], "right") - 1
            pairs = np.unique(text_no * len(features) + at[known])
            logits[row:row + len(offsets) - 1] += np.bincount(
                pairs // len(features), weights[pairs % len(features)], len(offsets) - 1)
        return pa.array(1 / (1 + np.exp(-logits)))

    return score(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out labels."""
    docs = tables.read(spark, data_dir, "documents", "doc_id", "text")
    labels = tables.read(spark, data_dir, "labels", "doc_id", "toxic")
    model = train(docs.where(~tables.held_out(F.col("doc_id"))),
                  labels.where(~tables.held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", tables.held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
