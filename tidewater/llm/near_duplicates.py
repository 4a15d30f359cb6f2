"""Near-duplicate documents by order min-hashing.

Documents are sequences of five-word runs, each labelled with its occurrence
number.  Every hash function of a sketch keeps the few smallest labelled runs
in their text order, so two sketches agree when the texts agree in content and
in order.  Candidates that share a sketch value are verified by aligning their
runs within a band, repeated ones included, and classes are the connected groups of verified pairs.

Exact copies are one representative.  Under a crowded sketch value all documents
are first compared with a central one.  Those outside the largest class that this
gives are then compared with all others there, in blocks of texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import tables, text_arrays
from tidewater.session import checkpoint_root, finished_shuffles_removed

RUN_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 12      # hash functions, each giving one value
KEPT_RUNS = 3      # smallest runs that make up a value
BLOCK_TEXTS = 256  # texts compared with as many others in one group
COUNTED_RUNS = 4096  # different runs that are counted at a time for two blocks

_MULTIPLIERS = np.random.default_rng(5).integers(0, 2**63, SKETCHES, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def text_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word runs of a text; a text of fewer words is one run."""
    return text_arrays.window_hashes(words, min(RUN_WORDS, len(words))) if len(words) else words


def labelled(runs: np.ndarray) -> np.ndarray:
    """``runs`` with a hash of its own for the second and every later occurrence of a run."""
    order = np.argsort(runs, kind="stable")
    same = np.concatenate([[False], runs[order][1:] == runs[order][:-1]])
    if not same.any():
        return runs
    place = np.arange(len(runs))
    repeat = place - np.maximum.accumulate(np.where(same, 0, place))
    runs, again = runs.copy(), order[same]
    runs[again] = text_arrays.mix(runs[again] + repeat[same].astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    return runs


def sketch(runs: np.ndarray) -> list[int]:
    """One value per hash function: its smallest labelled runs, hashed in text order."""
    runs = labelled(runs)
    values = []
    for i, multiplier in enumerate(_MULTIPLIERS):
        chosen = np.arange(len(runs))
        if len(runs) > KEPT_RUNS:
            chosen = np.sort(np.argpartition(runs * multiplier, KEPT_RUNS - 1)[:KEPT_RUNS])
        value = i
        for run in runs[chosen].tolist():
            value = (value * 0x100000001B3 ^ run) * 0x9E3779B97F4A7C15 % 2**64
        values.append(value - 2**63)
    return values


def banded_alignment(first: np.ndarray, second: np.ndarray, band: int) -> int:
    """Most runs that two texts have in common in the same order, none shifted by more than ``band``."""
    _, codes = np.unique(np.concatenate([first, second]), return_inverse=True)
    outside = np.full(band + 1, -1)
    at_first = np.concatenate([outside, codes[:len(first)], outside, outside])
    best = np.zeros(2 * band + 2, np.int64)   # by shift; the last entry is never reached
    for place, code in enumerate(codes[len(first):]):
        matched = best[:-1] + (at_first[place + 1:place + 2 * band + 2] == code)
        np.maximum.accumulate(np.maximum(matched, best[1:]), out=best[:-1])
    return int(best[np.clip(len(first) - len(second) + band, 0, 2 * band)])


def similarity(first: np.ndarray, second: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of two texts' runs that align in order, or 0 if below ``least``.

    Pairs that reach ``least`` cannot shift a run further than the band allows,
    so only matches within it are aligned.
    """
    total = len(first) + len(second)
    if not total:
        return 0.0
    band = int(total * (1 - least) / (1 + least) + 1e-9)
    _, at_first, at_second = np.intersect1d(labelled(first), labelled(second), assume_unique=True, return_indices=True)
    shared = len(at_first)   # no alignment has more
    if shared < least * (total - shared) - 1e-9:
        return 0.0
    path = at_second[np.argsort(at_first)]
    if len(path) > 1 and not (np.diff(path) > 0).all():
        # Some text moved, or a repeated run is aligned with another of its occurrences.
        length = min(len(first), len(second))
        same = first[:length] == second[:length]
        start = length if same.all() else int(np.argmin(same))
        same = first[::-1][:length - start] == second[::-1][:length - start]
        end = len(same) if same.all() else int(np.argmin(same))
        shared = start + end + banded_alignment(first[start:len(first) - end], second[start:len(second) - end], band)
    share = shared / (total - shared)
    return share if share >= least else 0.0


def _text_runs(texts: pa.Array) -> list[np.ndarray]:
    runs = []
    for _, data, offsets in text_arrays.byte_slices(texts):
        starts, ends = text_arrays.word_bounds(data, offsets)
        words = text_arrays.span_hashes(data, starts, ends)
        begin = text_arrays.row_counts(starts, offsets)
        runs += [text_runs(words[a:b]) for a, b in zip(begin[:-1], begin[1:])]
    return runs


def _sketch_rows(batches):
    """Content hash, number of runs and sketch of every text."""
    for batch in batches:
        texts = batch.column("text")
        contents, sizes, sketches = [], [], []
        for i, runs in enumerate(_text_runs(texts)):
            # Texts without words are alike only if they are equal.
            content = runs.tobytes() if len(runs) else (texts[i].as_py() or "").encode() + b"\0"
            contents.append(hashlib.blake2b(content, digest_size=16).digest())
            sizes.append(len(runs))
            sketches.append(sketch(runs) if len(runs) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(contents, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "content", "runs", "sketch"])


@F.arrow_udf(T.DoubleType())
def _similarity(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array([similarity(a, b) for a, b in zip(_text_runs(first), _text_runs(second))], pa.float64())


def _distinct_runs(batches):
    """Every different run of a text, and how often it occurs there."""
    for batch in batches:
        found = [np.unique(runs, return_counts=True) for runs in _text_runs(batch.column("text"))]
        rows = np.repeat(np.arange(len(found)), [len(runs) for runs, _ in found])
        runs, times = (np.concatenate(x) if x else np.zeros(0) for x in zip(*found)) if found else ([], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows)), pa.array(np.asarray(runs, np.uint64).view(np.int64)),
             pa.array(np.asarray(times, np.int64))], ["doc_id", "run", "times"])


def _own_runs(texts: DataFrame) -> DataFrame:
    """How many runs each of ``texts`` has that no other one has: ``doc_id, own``."""
    return (texts.select("doc_id", "text").mapInArrow(_distinct_runs, "doc_id bigint, run bigint, times bigint")
            .groupBy("run").agg(F.count(F.lit(1)).alias("texts"), F.min("doc_id").alias("doc_id"),
                                F.min("times").alias("times"))
            .where("texts = 1").groupBy("doc_id").agg(F.sum("times").alias("own")))


def _neighbours(batches):
    """Pairs of documents that follow each other under the same sketch value."""
    last = None
    for batch in batches:
        rows = list(zip(*(batch.column(name).to_pylist() for name in ("value", "doc_id", "runs"))))
        pairs = [(a[1], b[1], a[2], b[2]) for a, b in zip([last, *rows], rows) if a and a[0] == b[0]]
        last = rows[-1] if rows else last
        columns = list(zip(*pairs)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], ["a", "b", "runs_a", "runs_b"])


def _may_reach(runs: str, other_runs: Column, shared: Column) -> Column:
    """Whether texts of these lengths can be similar enough if at most ``shared`` runs align."""
    return shared >= SIMILARITY * (F.col(runs) + other_runs - shared) - 1e-9


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b``, without those whose lengths differ by more than the similarity allows."""
    return (pairs.where("a != b")
            .where(F.least("runs_a", "runs_b") >= SIMILARITY * F.greatest("runs_a", "runs_b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the similarity of their texts as ``share``."""
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", _similarity("text_a", "text_b").alias("share")).checkpoint())


def shared_runs(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """How many runs each text of ``first`` has in common with each of ``second``, repeated ones included."""
    sides = [[labelled(runs) for runs in side] for side in (first, second)]
    common = np.intersect1d(*[np.concatenate([np.zeros(0, np.uint64), *side]) for side in sides])
    counts = np.zeros((len(first), len(second)), np.float32)
    if not len(common):
        return counts
    places = []
    for side in sides:
        runs, text = np.concatenate(side), np.repeat(np.arange(len(side)), [len(x) for x in side])
        place = np.minimum(np.searchsorted(common, runs), len(common) - 1)
        found = common[place] == runs
        order = np.argsort(place[found], kind="stable")
        places.append((text[found][order], place[found][order]))
    for start in range(0, len(common), COUNTED_RUNS):
        has = []
        for side, (text, place) in zip(sides, places):
            begin, end = np.searchsorted(place, [start, start + COUNTED_RUNS])
            has.append(np.zeros((len(side), COUNTED_RUNS), np.float32))
            has[-1][text[begin:end], place[begin:end] - start] = 1
        counts += has[0] @ has[1].T
    return counts


def _block_links(key: tuple, texts: pa.Table) -> pa.Table:
    """Similar texts of different classes in two blocks; no further ones between classes that are linked here."""
    runs = _text_runs(texts.column("text"))
    ids, classes = texts.column("doc_id").to_pylist(), texts.column("class").to_numpy()
    first, second = (np.flatnonzero(texts.column("block").to_numpy() == block.as_py()) for block in key[1:])
    shared = shared_runs([runs[i] for i in first], [runs[i] for i in second])   # no alignment has more
    sizes = np.array([len(x) for x in runs])
    total = sizes[first][:, None] + sizes[second]
    may = (shared >= SIMILARITY * (total - shared) - 1e-9) & (classes[first][:, None] != classes[second])
    if key[1] == key[2]:
        may &= first[:, None] < second
    merged, links = {c: c for c in classes.tolist()}, []

    def root(of: int) -> int:
        while merged[of] != of:
            of = merged[of]
        return of

    for i, j in zip(*(side[at].tolist() for side, at in zip((first, second), np.nonzero(may)))):
        one, other = root(classes[i].item()), root(classes[j].item())
        if one != other and similarity(runs[i], runs[j]):
            merged[max(one, other)] = min(one, other)
            links.append((ids[i], ids[j]))
    return pa.table([pa.array(c, pa.int64()) for c in list(zip(*links)) or [(), ()]], ["a", "b"])


def _linked_in_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all classes of ``members`` with similar texts under one value.

    The texts of a value are dealt into blocks of about :data:`BLOCK_TEXTS`, its
    largest class apart from the others.  Two blocks are compared together, except
    two of the largest class, so a text is sent once for each block it meets.
    """
    largest = (members.groupBy("value", "class").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("value").agg(F.max(F.struct("size", "class")).alias("largest"), F.sum("size").alias("size"))
               .select("value", F.col("largest.class").alias("largest"),
                       F.floor(F.col("largest.size") / BLOCK_TEXTS + 1).alias("largest_blocks"),
                       F.floor((F.col("size") - F.col("largest.size")) / BLOCK_TEXTS + 1).alias("blocks")))
    is_largest, deal = F.col("class") == F.col("largest"), F.xxhash64("doc_id")
    in_blocks = members.join(largest, "value").select(
        "value", "doc_id", "class",
        F.when(is_largest, F.col("blocks") + F.pmod(deal, "largest_blocks")).otherwise(F.pmod(deal, "blocks")).alias("block"),
        F.when(is_largest, F.col("blocks")).otherwise(F.col("blocks") + F.col("largest_blocks")).alias("others"))
    met = in_blocks.select("value", "doc_id", "class", "block", F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("other"))
    return (met.join(texts, "doc_id").withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
            .groupBy("value", "first", "second").applyInArrow(_block_links, "a bigint, b bigint").distinct().checkpoint())


def linked_classes(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Classes of the different texts in ``sketches(doc_id, runs, sketch)``, as of :func:`connected_classes`.

    Under each sketch value every document is first compared with the one that
    shares the most values with others, and with the next one in the order of
    their least values.  Under values that still hold several classes, every two
    documents of different classes are then compared.
    """
    values = sketches.select("doc_id", "runs", F.array_min("sketch").alias("least"),
                             F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    crowded = values.join(shared, "value").checkpoint()
    weight = crowded.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    ranked = crowded.join(weight, "doc_id").withColumn("rank", F.struct("weight", "doc_id"))
    central = ranked.groupBy("value").agg(F.max(F.struct("rank", "runs")).alias("central"))
    stars = ranked.join(central, "value").select(
        "value", "doc_id", "runs", "rank", F.col("central.rank.doc_id").alias("centre"),
        F.col("central.runs").alias("centre_runs")).checkpoint()
    chains = (crowded.repartitionByRange("value", "least", "doc_id")
              .sortWithinPartitions("value", "least", "doc_id").select("value", "doc_id", "runs")
              .mapInArrow(_neighbours, "a bigint, b bigint, runs_a bigint, runs_b bigint"))
    compared = _compared(_ordered_pairs(stars.select(
        F.col("doc_id").alias("a"), F.col("centre").alias("b"), F.col("runs").alias("runs_a"),
        F.col("centre_runs").alias("runs_b")).unionByName(chains)), texts)
    classes = connected_classes(compared.where(F.col("share") >= SIMILARITY).select("a", "b"))

    members = _undecided(stars.select("value", "doc_id", "runs"), classes)
    if members.isEmpty():
        return classes
    # Texts align in no more runs than either of them shares with any other text here.
    texts = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()
    shortest = members.groupBy("value").agg(F.min("runs").alias("shortest"))
    shared = F.col("runs") - F.coalesce("own", F.lit(0))
    members = (members.join(_own_runs(texts), "doc_id", "left").withColumn("shared", shared)
               .join(shortest, "value").where(_may_reach("runs", F.greatest("shortest", "shared"), F.col("shared")))
               .select("value", "doc_id", "runs"))
    links = _linked_in_blocks(_undecided(members, classes), texts)
    if links.isEmpty():
        return classes
    return connected_classes(links.unionByName(classes.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))))


def _undecided(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``members`` with their ``class``, under values that hold several classes."""
    members = (members.join(classes, "doc_id", "left")
               .withColumn("class", F.coalesce("class_id", "doc_id")).drop("class_id"))
    several = (members.groupBy("value").agg(F.min("class").alias("least"), F.max("class").alias("greatest"))
               .where("least < greatest").select("value"))
    return members.join(several, "value", "left_semi").checkpoint()


def connected_classes(pairs: DataFrame) -> DataFrame:
    """The least member of the group that each document of ``pairs(a, b)`` is linked to.

    Links are replaced step by step by links to smaller members until every
    member points at the least one.  Returns ``doc_id, class_id`` without the
    least members themselves.
    """
    def point_at_least(links: DataFrame, include_self: bool) -> DataFrame:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        if include_self:  # both directions are given; larger neighbours move to the least one
            least = least.select("a", F.least("a", "least").alias("least"))
            return links.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.unionByName(least.select("a", F.col("least").alias("b")))

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = point_at_least(both, True).where("a != b").distinct()
        links = point_at_least(links, False).where("a != b").distinct().checkpoint()
    return links.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of every document of ``docs(doc_id bigint, text)``: ``doc_id, class_id, copies``.

    Documents whose runs of five words reach a similarity of 0.8 in order are
    linked, and ``class_id`` is the least id of all documents linked directly or
    through others.  ``copies`` counts the documents with the same words.  Null
    texts are empty; texts without words are alike only if equal.  Rows without
    an id have a null class, and rows that repeat one have that document's
    least class.  Needs a checkpoint folder (``spark.checkpoint.dir``).
    """
    checkpoint_root(docs.sparkSession)
    sketches = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .mapInArrow(_sketch_rows, "doc_id bigint, content binary, runs bigint, sketch array<bigint>")
                .checkpoint())
    distinct = (sketches.where("doc_id is not null").groupBy("content")
                .agg(F.min(F.struct("doc_id", "runs", "sketch")).alias("first"),
                     F.count(F.lit(1)).alias("copies")))
    with finished_shuffles_removed(docs.sparkSession):
        classes = linked_classes(distinct.select("first.*"), docs.select("doc_id", "text").where("doc_id is not null"))
    first = distinct.select("content", "copies", F.col("first.doc_id").alias("doc_id"))
    labelled = (first.join(classes, "doc_id", "left")
                .select("content", "copies", F.coalesce("class_id", "doc_id").alias("class_id")))
    return (sketches.select("doc_id", "content").join(labelled, "content", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"),
                    "copies"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(tables.read(spark, data_dir, "documents", "doc_id", "text"))
