"""Benchmark decontamination by winnowed fingerprints.

Both sides keep the minimum hash of five-word runs in every window of ten
words.  Any ten words that a document shares with a benchmark item therefore
select the same run on both sides, so joining the fingerprints misses none.
Each joined fingerprint is then extended word by word, within the window it
guarantees, which also removes accidental hash matches.

A bit map of fixed size tells tasks which fingerprints cannot belong to any
item, so only likely hits are shuffled, whatever the size of the benchmark.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import tables, text_arrays

WINDOW_WORDS = 10
RUN_WORDS = 5

_BITS = 24                # the bit map has 2**24 bits, which is 2 MB
_BUCKET_BITS = 32_768     # bits in one value of Spark's bitmap aggregates
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _fingerprints(hashes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed runs of all texts: word positions and hashes.

    ``begin`` holds the first word of each text and the end of the last one.
    """
    runs = text_arrays.window_hashes(hashes, RUN_WORDS)
    windows = len(hashes) - WINDOW_WORDS + 1
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, at = runs[:windows].copy(), np.arange(windows)
    for i in range(1, WINDOW_WORDS - RUN_WORDS + 1):
        later = runs[i:i + windows]
        lower = later <= least
        least[lower] = later[lower]
        at[lower] = np.flatnonzero(lower) + i
    whole = np.ones(windows, bool)    # windows that lie in one text
    for end in begin[1:-1]:
        whole[max(0, end - WINDOW_WORDS + 1):end] = False
    at = np.unique(at[whole])
    return at, runs[at]


def _whole_runs(hashes: np.ndarray, begin: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``size`` words that lie in one text, as positions and hashes."""
    runs = text_arrays.window_hashes(hashes, size) + np.uint64(size)
    whole = np.ones(len(runs), bool)
    for end in begin[1:-1]:
        whole[max(0, end - size + 1):end] = False
    at = np.flatnonzero(whole)
    return at, runs[at]


def _context(data: np.ndarray, starts, ends, low: int, high: int) -> str:
    """Words ``low`` to ``high`` (exclusive), in lower case and joined by spaces."""
    return b" ".join(_WORD.findall(data[starts[low]:ends[high - 1]].tobytes().lower())).decode()


def _item_rows(batches):
    """Fingerprints of benchmark items; an item under ten words is one run of its own length."""
    around = WINDOW_WORDS - RUN_WORDS
    for batch in batches:
        index, keys, contexts, leads, sizes = [], [], [], [], []
        for row, data, offsets in text_arrays.byte_slices(batch.column("text")):
            starts, ends = text_arrays.word_bounds(data, offsets)
            hashes = text_arrays.span_hashes(data, starts, ends)
            begin = text_arrays.row_counts(starts, offsets)
            for i, (first, last) in enumerate(zip(begin[:-1], begin[1:])):
                size = min(int(last - first), WINDOW_WORDS)
                if not size:
                    continue
                own, bounds = hashes[first:last], np.array([0, last - first])
                at, runs = (_fingerprints(own, bounds) if size == WINDOW_WORDS
                            else _whole_runs(own, bounds, size))
                for position, key in zip(at + first, runs):
                    low = max(first, position - around) if size == WINDOW_WORDS else first
                    high = min(last, position + WINDOW_WORDS)
                    index.append(row + i)
                    keys.append(key)
                    contexts.append(_context(data, starts, ends, low, high))
                    leads.append(position - low)
                    sizes.append(size)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(pa.array(index, pa.int64())),
             pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(contexts, pa.string()),
             pa.array(leads, pa.int32()), pa.array(sizes, pa.int32())],
            ["item_id", "fingerprint", "item_words", "item_lead", "size"])


def _document_rows(likely: np.ndarray, short_sizes: list[int]):
    """One row per text with its word count, and one per fingerprint that an item may have."""
    around = WINDOW_WORDS - RUN_WORDS

    def run(batches):
        for batch in batches:
            index, counts, keys, places, contexts, leads = [], [], [], [], [], []
            for row, data, offsets in text_arrays.byte_slices(batch.column("text")):
                starts, ends = text_arrays.word_bounds(data, offsets)
                hashes = text_arrays.span_hashes(data, starts, ends)
                begin = text_arrays.row_counts(starts, offsets)
                texts = len(begin) - 1
                index += range(row, row + texts)
                counts += np.diff(begin).tolist()
                for extra in (keys, places, contexts, leads):
                    extra += [None] * texts
                kinds = [(WINDOW_WORDS, *_fingerprints(hashes, begin))]
                kinds += [(size, *_whole_runs(hashes, begin, size)) for size in short_sizes]
                for size, at, runs in kinds:
                    hit = likely[runs >> np.uint64(64 - _BITS)]
                    for position, key in zip(at[hit].tolist(), runs[hit].view(np.int64).tolist()):
                        text = int(np.searchsorted(begin, position, "right")) - 1
                        first, last = int(begin[text]), int(begin[text + 1])
                        low = max(first, position - around) if size == WINDOW_WORDS else position
                        high = min(last, position + size)
                        index.append(row + text)
                        counts.append(None)
                        keys.append(key)
                        places.append(position - first)
                        contexts.append(_context(data, starts, ends, low, high))
                        leads.append(position - low)
            at = pa.array(index, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("version").take(at),
                 pa.array(counts, pa.int64()), pa.array(keys, pa.int64()), pa.array(places, pa.int64()),
                 pa.array(contexts, pa.string()), pa.array(leads, pa.int32())],
                ["doc_id", "version", "n_words", "fingerprint", "place", "words", "lead"])
    return run


@F.arrow_udf(T.StructType().add("first", "long").add("last", "long"))
def _extend(place: pa.Array, words: pa.Array, lead: pa.Array,
            item_words: pa.Array, item_lead: pa.Array, size: pa.Array) -> pa.Array:
    """Word range that a document shares with an item around a fingerprint; null if too short."""
    out = []
    for at, here, i, there, j, least in zip(*(x.to_pylist() for x in (
            place, words, lead, item_words, item_lead, size))):
        if here is None or there is None:
            out.append(None)
            continue
        here, there = here.split(" "), there.split(" ")
        left = right = 0
        while left < min(i, j) and here[i - left - 1] == there[j - left - 1]:
            left += 1
        while right < min(len(here) - i, len(there) - j) and here[i + right] == there[j + right]:
            right += 1
        out.append({"first": at - left, "last": at + right} if left + right >= least else None)
    return pa.array(out, pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _likely_fingerprints(items: DataFrame) -> np.ndarray:
    """Bit map over the leading bits of the items' fingerprints."""
    bit = F.shiftrightunsigned("fingerprint", 64 - _BITS) + 1
    rows = (items.select(bit.alias("bit"))
            .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    likely = np.zeros(1 << _BITS, bool)
    for row in rows:
        start = (row.bucket - 1) * _BUCKET_BITS
        likely[start:start + _BUCKET_BITS] = np.unpackbits(
            np.frombuffer(row.bits, np.uint8), bitorder="little")
    return likely


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of ``docs(doc_id, text)`` that lie in passages of ``benchmark(item_id, text)``.

    Returns ``doc_id, n_words, n_hit, item_ids`` (sorted texts).  A passage is
    ten consecutive words of an item, or all words of a shorter one; letters
    A-Z match in either case.  Null and empty texts have no words and no hits.
    Rows equal in id and text give one result row; items that repeat an id
    count as one item, and an item without an id has the empty name.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             "text").mapInArrow(
        _item_rows, "item_id string, fingerprint bigint, item_words string, item_lead int, size int")
    short = [r["size"] for r in items.where(F.col("size") < WINDOW_WORDS)
             .select("size").distinct().collect()]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # The likely-fingerprint map is read by every task; Spark broadcasts it with the function.
    found = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        _document_rows(_likely_fingerprints(items), short),
        f"doc_id {id_type}, version bigint, n_words bigint, fingerprint bigint, place bigint, "
        "words string, lead int")
    # Rows that only carry a word count get keys of their own, so they spread over all tasks.
    found = found.withColumn("fingerprint", F.coalesce("fingerprint", F.xxhash64("doc_id", "version")))
    joined = found.join(items, "fingerprint", "left").select(
        "doc_id", "version", "n_words", "item_id",
        _extend("place", "words", "lead", "item_words", "item_lead", "size").alias("span"))
    # Spans sorted by their start are merged as they are summed up.
    covered = F.aggregate(
        F.sort_array(F.collect_set("span")),
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("words")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["last"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0).cast("bigint"),
                                        span["last"] - F.greatest(done["end"], span["first"]))
             ).alias("words")),
        lambda done: done["words"])
    return joined.groupBy("doc_id", "version").agg(
        F.max("n_words").alias("n_words"), covered.alias("n_hit"),
        F.sort_array(F.collect_set(F.when(F.col("span").isNotNull(), F.col("item_id")))).alias("item_ids"),
    ).drop("version")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found in it."""
    found = contamination(tables.read(spark, data_dir, "documents", "doc_id", "text"),
                          tables.read(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
