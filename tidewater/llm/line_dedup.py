"""Removal of lines that many documents share.

Every line is normalised and hashed, distinct documents are counted per hash,
and lines over the threshold are dropped; what is left of each document keeps
its order.  Only hashes are shuffled for the counts, never texts.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import tables

MIN_DOCUMENTS = 10
MIN_KEY_CHARS = 1

_SPACE = b" \t\n\x0b\x0c\r"


def line_hash(line: bytes, min_chars: int = MIN_KEY_CHARS) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z in lower case.

    None for lines whose key has fewer than ``min_chars`` characters.
    """
    key = line.strip(_SPACE).lower()
    if not key or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _distinct_line_hashes(min_chars: int):
    def run(batches):
        for batch in batches:
            ids, hashes = [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                found = {line_hash(line, min_chars) for line in (text or b"").split(b"\n")}
                found.discard(None)
                hashes += found
                ids += [i] * len(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(hashes, pa.binary())],
                ["doc_id", "line"])
    return run


def shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                 min_chars: int = MIN_KEY_CHARS, keep_first: bool = False) -> DataFrame:
    """Per document that loses lines, the hashes of those lines: ``doc_id, lines``.

    ``docs`` has ``doc_id`` and ``text``; every row is a document, in which a
    line counts once.  With ``keep_first`` the document with the lowest id
    keeps its copy, so that no line vanishes from the corpus altogether.
    """
    lines = docs.select("doc_id", "text").mapInArrow(
        _distinct_line_hashes(min_chars),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, line binary")
    # A document is one row of this table, so rows are counted, with partial
    # counts before the shuffle: a line in a third of all documents is one row per task.
    frequent = (lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"),
                                          F.min("doc_id").alias("first"))
                .where(F.col("documents") >= min_documents).select("line", "first"))
    dropped = lines.join(frequent, "line")
    if keep_first:
        dropped = dropped.where(F.col("doc_id") != F.col("first"))
    return dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


@F.arrow_udf(T.StructType().add("n_lines", "long").add("n_dropped", "long").add("kept", "string"))
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    totals, losses, kept = [], [], []
    for text, hashes in zip(texts.cast(pa.binary()).to_pylist(), dropped.to_pylist()):
        lines = (text or b"").split(b"\n")
        totals.append(len(lines))
        if hashes:
            hashes = set(hashes)
            lines = [line for line in lines if line_hash(line) not in hashes]
        losses.append(totals[-1] - len(lines))
        kept.append(b"\n".join(lines))
    return pa.StructArray.from_arrays(
        [pa.array(totals, pa.int64()), pa.array(losses, pa.int64()),
         pa.array(kept, pa.binary()).cast(pa.string())], ["n_lines", "n_dropped", "kept"])


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      min_chars: int = MIN_KEY_CHARS, keep_first: bool = False) -> DataFrame:
    """``docs`` with a column ``lines``: struct of ``n_lines``, ``n_dropped`` and the text ``kept``.

    A null or empty text is one empty line, which is always kept.  Rows that
    repeat a document id count as documents of their own and are all returned.
    Rows without an id are returned unchanged and not counted.
    """
    dropped = shared_lines(docs.where(F.col("doc_id").isNotNull()), min_documents, min_chars, keep_first)
    # A name that no column of the documents can clash with by accident.
    found = f"shared_lines_{uuid.uuid4().hex}"
    return (docs.join(dropped.withColumnRenamed("lines", found), "doc_id", "left")
            .withColumn("lines", _without_lines("text", found)).drop(found))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of the remaining text of every document."""
    kept = drop_shared_lines(tables.read(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped",
                       F.sha2(F.col("lines.kept").cast("binary"), 256).alias("kept_sha256"))
