"""Draw of documents that look like a target corpus, by importance resampling.

Texts are hashed into buckets of word runs.  A bucket's gain is the log ratio of
its share in the target and in the corpus; a document's weight is the mean gain
of its features, and adding Gumbel noise to the weights turns "take the highest
scores" into a weighted draw without replacement.

The sum of gains is bit-sliced: a document's bucket counts are planes of one bit
per bucket, as are the gains, apart for either sign.  The bits that a count plane
and a gain plane share, times their two powers of two, add up to the exact sum.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import tables, text_arrays
from tidewater.session import materialize

BUCKETS = 10_000
RUN_WORDS = 1         # features are the runs of one to so many words
MIN_WORDS = 20        # shorter documents are scored, but never drawn
PERCENT = 10
SEED = "2024"

_STEPWISE_BYTES = 64  # longer features are hashed one at a time
_PLANE_ROWS = 256     # documents whose planes are in memory at a time


def _crc_table() -> np.ndarray:
    """What one more byte adds to a reflected CRC-32, for each value of the byte that it displaces."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC_TABLE = _crc_table()


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of many byte spans, one byte of all of them at a time."""
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, _STEPWISE_BYTES + 1), kind="stable")
    sizes = np.sort(lengths)
    at = starts[order]
    running = crc[order]
    for step in range(min(int(sizes[-1]) if len(sizes) else 0, _STEPWISE_BYTES)):
        left = len(sizes) - np.searchsorted(sizes, step, "right")
        running[:left] = _CRC_TABLE[(running[:left] ^ data[at[:left] + step]) & 0xFF] ^ running[:left] >> 8
    crc[order] = ~running
    for i in np.flatnonzero(lengths > _STEPWISE_BYTES):
        crc[i] = zlib.crc32(data[starts[i]:ends[i]])
    return crc


def text_buckets(texts: pa.Array, buckets: int, run_words: int):
    """Slices of texts as (first row, words per row, row of each feature, bucket of each feature)."""
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    for row, data, offsets in text_arrays.byte_slices(texts):
        data = lower[data]
        starts, ends = text_arrays.word_bounds(data, offsets)
        begin = text_arrays.row_counts(starts, offsets)
        words = np.diff(begin)
        if run_words > 1:  # words joined by one space, whatever stood between them
            lengths = ends - starts + 1
            to = np.cumsum(lengths) - lengths
            joined = np.full(int(lengths.sum()), ord(" "), np.uint8)
            source = np.arange(len(joined)) + np.repeat(starts - to, lengths)
            inside = np.ones(len(joined), bool)
            inside[to + lengths - 1] = False
            joined[inside] = data[source[inside]]
            data, starts, ends = joined, to, to + lengths - 1
        text = np.repeat(np.arange(len(words)), words)
        rows, hashes = [text], [crc32_spans(data, starts, ends)]
        for size in range(2, run_words + 1):
            whole = np.flatnonzero(text[size - 1:] == text[:len(text) - size + 1])
            rows.append(text[whole])
            hashes.append(crc32_spans(data, starts[whole], ends[whole + size - 1]))
        yield row, words, np.concatenate(rows), np.concatenate(hashes).astype(np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, run_words: int = RUN_WORDS) -> np.ndarray:
    """How many features of all ``texts(text)`` fall into each bucket.

    Every task adds up its own texts, so only one row per task and bucket is shuffled.
    """
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, found in text_buckets(batch.column(0), buckets, run_words):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "count"])

    summed = (texts.select("text").mapInArrow(count, "bucket bigint, count bigint")
              .groupBy("bucket").agg(F.sum("count").alias("count")).toArrow())
    counts = np.zeros(buckets, np.int64)
    counts[summed.column("bucket").to_numpy()] = summed.column("count").to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s, t, buckets = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Non-negative integers (rows x buckets) as planes x rows x 64-bit words."""
    width = -values.shape[1] % 64
    values = np.pad(values, ((0, 0), (0, width)))
    planes = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack([np.packbits(values >> i & 1, axis=1, bitorder="little").view(np.uint64) for i in range(planes)])


def sliced_sums(counts: np.ndarray, gain_planes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Sum of count times gain for every row of ``counts`` (rows x buckets).

    ``gain_planes`` are the :func:`bit_planes` of the positive gains and of the sizes of the negative ones.
    """
    totals = np.zeros(len(counts), np.int64)
    for i, plane in enumerate(bit_planes(counts)):
        for sign, of_gains in zip((1, -1), gain_planes):
            for j, gain in enumerate(of_gains):
                totals += sign * (np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) << i + j)
    return totals


def importance(text: Column, bucket_gains: np.ndarray, run_words: int = RUN_WORDS) -> Column:
    """Struct of a text's ``n_words``, ``n_features`` and ``weight``, the mean gain of its features rounded down."""
    buckets = len(bucket_gains)

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pa.Array) -> pa.Array:
        planes = tuple(bit_planes(np.maximum(sign * bucket_gains, 0)[None]) for sign in (1, -1))
        n_words, n_features, totals = (np.zeros(len(texts), np.int64) for _ in range(3))
        for first, words, rows, found in text_buckets(texts, buckets, run_words):
            n_words[first:first + len(words)] = words
            order = np.argsort(rows, kind="stable")
            rows, found = rows[order], found[order]
            edges = np.searchsorted(rows, np.arange(len(words) + 1))
            n_features[first:first + len(words)] = np.diff(edges)
            for row in range(0, len(words), _PLANE_ROWS):
                end = min(row + _PLANE_ROWS, len(words))
                part = slice(edges[row], edges[end])
                counts = np.bincount((rows[part] - row) * buckets + found[part], minlength=(end - row) * buckets)
                totals[first + row:first + end] = sliced_sums(counts.reshape(-1, buckets), planes)
        return pa.StructArray.from_arrays(
            [pa.array(c) for c in (n_words, n_features, totals // np.maximum(n_features, 1))],
            ["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel_noise(doc_id: Column, seed: str = SEED) -> Column:
    """Thousandths of a Gumbel draw that depends on the seed and the document only, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: str = SEED) -> DataFrame:
    """Score all ``docs(doc_id, text)`` and rank the drawn share of those that resemble ``target(text)``.

    Returns ``doc_id, n_features, weight, score, rank``; ``rank`` is null for
    documents that are not drawn.  Null and empty texts have no features and
    weight 0.  Rows without an id have no score and are never drawn; rows that
    repeat an id are documents of their own.  Needs a checkpoint folder
    (``spark.checkpoint.dir``), where the scores are written once.
    """
    of_corpus, of_target = bucket_counts(docs), bucket_counts(target)
    found = importance(F.col("text"), gains(of_corpus, of_target))
    scored = materialize(docs.select("doc_id", found.alias("found")).select(
        "doc_id", "found.*", (F.col("found.weight") + gumbel_noise(F.col("doc_id"))).alias("score")))
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    # Scores are whole numbers in a fixed range, so this table stays small however many documents there are.
    per_score = scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("documents"))
    higher = F.sum("documents").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    wanted = F.floor(percent * F.sum("documents").over(Window.partitionBy()) / 100)
    reached = (per_score.select("score", F.coalesce(higher, F.lit(0)).alias("higher"), wanted.alias("wanted"))
               .where("higher < wanted"))
    scored = scored.join(F.broadcast(reached), "score", "left")
    candidate = eligible & F.col("wanted").isNotNull()
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(candidate).withColumn("rank", place)
    rest = scored.where(~candidate).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select(
        "doc_id", "n_features", "weight", "score",
        F.when(F.col("rank") <= F.col("wanted"), F.col("rank")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resample(tables.read(spark, data_dir, "documents", "doc_id", "text"),
                    tables.read(spark, data_dir, "benchmark", "text"))
