"""How corpus filters interact: what each removes alone, together and in every order.

A document that fails some of five filters survives exactly those subsets of the
filters that hold none of its failures.  That is one word of 32 bits, a bit for
each subset.  Adding the words up bit by bit tells how many documents survive
each subset, and every order of applying the filters only walks through subsets,
so one pass over the corpus answers all 120 orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import tables

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"

_SUBSETS = 1 << len(FILTERS)
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_COUNTED_ROWS = 1 << 16   # words of a task that are added up at a time

# The word of each set of failures: bit S is set if the subset S holds none of them.
SURVIVAL_WORDS = np.array([sum(1 << subset for subset in range(_SUBSETS) if not subset & failures)
                           for failures in range(_SUBSETS)], np.uint32)


def text_failures(text: str) -> int:
    """Bits of the filters A to D that a text fails; E needs the other texts."""
    data = text.encode()
    words = data.split()   # at ASCII white space
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * len(text)) << 2
            | (len(data.translate(None, SYMBOLS)) < len(data)) << 3)


@F.arrow_udf(T.IntegerType())
def _text_failures(texts: pa.Array) -> pa.Array:
    return pa.array([text_failures(text or "") for text in texts.to_pylist()], pa.int32())


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Carry-save addition turns three words into a word of sums and one of
    carries, which count double, until at most two words of each value are left.
    """
    counts = np.zeros(32, np.int64)
    bits = np.arange(32, dtype=np.uint32)
    value = 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, words[3 * third:]])
        counts += value * (words[:, None] >> bits & 1).sum(axis=0, dtype=np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        value *= 2
    return counts


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset by part: all documents, the good ones and the toxic ones."""
    def counted(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        codes = table.column("part").combine_chunks().dictionary_encode()
        part = codes.indices.to_numpy()
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(len(codes.dictionary) + 1))
        words = SURVIVAL_WORDS[table.column("failures").to_numpy()[order]]
        chosen = [np.ones(len(part), bool), *(table.column(c).to_numpy()[order] for c in ("good", "toxic"))]
        counts = [[positional_popcount(words[a:b][of[a:b]]) for a, b in zip(edges[:-1], edges[1:])] for of in chosen]
        return pa.RecordBatch.from_arrays(
            [codes.dictionary, *(pa.array([c.tolist() for c in column], pa.list_(pa.int64())) for column in counts)],
            ["part", "documents", "good", "toxic"])

    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= _COUNTED_ROWS:
            yield counted(waiting)
            waiting, rows = [], 0
    if rows:
        yield counted(waiting)


def failures(docs: DataFrame) -> DataFrame:
    """The filters that each row of ``docs(doc_id, text, ...)`` fails, as bits; ``text`` is replaced by them.

    A repeated text fails E in all rows but those with its least id.
    """
    hashed = docs.select(
        *[c for c in docs.columns if c != "text"], _text_failures("text").alias("failures"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("content"))
    # Joined by document, not by text: a text may fill a third of the corpus.
    first = hashed.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    repeated = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return (hashed.join(first, ["doc_id", "content"], "left")
            .withColumn("failures", F.col("failures") + F.when(repeated, 16).otherwise(0))
            .drop("content", "is_first"))


def survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, how many documents survive each subset of the filters: ``part, documents, good, toxic``.

    Entry ``S`` of an array belongs to the subset whose filters are the bits of ``S``.
    """
    flags = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failures(docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))).join(
        flags, "doc_id", "left")
    counts = (rows.select("part", "failures", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
              .mapInArrow(_count_survivors, "part string, documents array<bigint>, good array<bigint>, toxic array<bigint>"))
    return counts.groupBy("part").agg(*[
        F.array(*[F.sum(F.col(c)[subset]) for subset in range(_SUBSETS)]).alias(c)
        for c in ("documents", "good", "toxic")])


def _steps() -> tuple[list[str], list[int], list[int]]:
    """Every order of the filters, and the subsets before and after each of its steps."""
    orders, before, after = [], [], []
    for order in permutations(range(len(FILTERS))):
        orders.append("".join(FILTERS[f] for f in order))
        applied = 0
        for f in order:
            before.append(applied)
            applied |= 1 << f
            after.append(applied)
    return orders, before, after


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of each step of every filter order, by part of ``docs(doc_id, text, source)``.

    ``kept`` documents remain after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but went earlier, and ``unique_fails``
    fail no other filter.  ``good_lost`` and ``toxic_lost`` are the removed ones
    labelled so in ``labels(doc_id, quality, toxic)``.  ``shapley`` is the number
    that the filter removes, summed over all orders.  Null texts are empty, and a
    null source is the part named by an empty string.  Rows without an id never
    count as repeated texts and have no label.
    """
    orders, before, after = _steps()
    n = F.col("n")
    step = (n % len(FILTERS)).cast("int")
    everything = _SUBSETS - 1

    def pick(values: list, at: Column) -> Column:
        return F.lit(values)[at.cast("int")]

    def at(counts: str, subset) -> Column:
        return F.col(counts)[subset]

    steps = (survivors(docs, labels).withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(len(before) - 1))))
             .select("*", pick(orders, F.floor(n / len(FILTERS))).alias("filter_order"), (step + 1).alias("step"),
                     pick(before, n).alias("before"), pick(after, n).alias("after"))
             .withColumn("filter", F.col("after") - F.col("before")))
    own = steps.select(
        "part", "filter_order", "step", "filter",
        at("documents", F.col("after")).alias("kept"),
        (at("documents", F.col("before")) - at("documents", F.col("after"))).alias("removed"),
        (at("documents", F.lit(0)) - at("documents", F.col("filter"))).alias("fails"),
        (at("documents", everything - F.col("filter")) - at("documents", F.lit(everything))).alias("unique_fails"),
        *[(at(c, F.col("before")) - at(c, F.col("after"))).alias(f"{c}_lost") for c in ("good", "toxic")])
    return own.select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def document_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction of the corpus filters in every source of the documents."""
    return filter_interactions(tables.read(spark, data_dir, "documents", "doc_id", "text", "source"),
                               tables.read(spark, data_dir, "labels", "doc_id", "quality", "toxic"))
