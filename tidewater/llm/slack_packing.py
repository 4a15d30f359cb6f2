"""Packing of whole documents into as few sequences as possible, by minimum bin slack.

Documents are tokenised once; what is packed is only the table of lengths, of
which there are at most as many as a sequence has tokens.  Sequence by sequence,
a subset-sum search over the lengths still available finds the fullest feasible
combination with the longest of them, and removes it as often as the counts
allow.  The resulting patterns cover the whole corpus, so the padding does not
depend on how the documents are partitioned.  Each piece then takes the next
free place of its length, by its number among all pieces of that length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import tables
from tidewater.session import materialize

WINDOW = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# How the tokenizer splits texts before it joins bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
CLOSING_TOKEN = "<|endoftext|>"

# Long white space that the splitter cannot look back over; its last character belongs to what follows.
_LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{1000,}+(?=[\S\x1c-\x1f])(?!" + re.escape(CLOSING_TOKEN) + ")")
_RANK_BITS = 44  # pieces of one length that can be numbered


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file: lines of a base64 token and its id.

    The closing token has the id after the last one, and is one id also where a text spells it out.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={CLOSING_TOKEN: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text of any length."""
    cuts = [0, *[space.end() - 1 for space in _LONG_SPACE.finditer(text)], len(text)]
    return [i for a, b in zip(cuts, cuts[1:]) for i in encoding.encode(text[a:b], allowed_special="all")]


def piece_starts(tokens: int, window: int = WINDOW) -> list[int]:
    """Where the pieces of a document begin: all but the first are whole windows."""
    first = tokens % window or window
    return [0, *range(first, tokens, window)]


def _cut_documents(tokenizer_path: str):
    def run(batches):
        encoding = byte_encoding(tokenizer_path)
        task = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            source, columns = [], ([], [], [], [], [])
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*token_ids(encoding, text or ""), END_OF_DOCUMENT], "<u4")
                starts = piece_starts(len(ids))
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    values = piece, start, stop - start, zlib.crc32(ids[start:stop]), seen[stop - start]
                    for column, value in zip(columns, values):
                        column.append(value)
                    source.append(row)
                    seen[stop - start] += 1
            piece, start, length, crc, nth = columns
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                 *[pa.array(c, pa.int64()) for c in (start, length, crc)],
                 pa.array([task] * len(source), pa.int32()), pa.array(nth, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])
    return run


def fullest_combination(counts: dict[int, int], room: int) -> Counter[int]:
    """The available lengths that together fill as much of ``room`` as possible.

    Bit ``n`` of ``reached`` says that some combination of the lengths so far has
    ``n`` tokens.  Long pieces are taken first, as short ones fit in later too.
    """
    limit = (1 << (room + 1)) - 1
    reached, stages = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        stages.append((length, reached))
        for _ in range(min(counts[length], room // length)):
            more = (reached | reached << length) & limit
            if more == reached:
                break
            reached = more
        if reached >> room:
            break
    filled = reached.bit_length() - 1
    chosen: Counter[int] = Counter()
    for length, before in reversed(stages):
        while not before >> filled & 1:
            chosen[length] += 1
            filled -= length
    return chosen


@dataclass(frozen=True)
class Layout:
    """Places of the pieces of each length, in runs of ``per_sequence`` places in every sequence.

    ``first`` holds the length in its upper bits and the number of the run's first
    piece below, in ascending order.
    """

    first: np.ndarray
    per_sequence: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def minimum_slack_layout(counts: dict[int, int], window: int = WINDOW) -> Layout:
    """Lay out ``counts`` (pieces per length, none longer than ``window``) in sequences."""
    left = {length: count for length, count in counts.items() if count}
    used: Counter[int] = Counter()
    runs, sequences = [], 0
    while left:
        longest = max(left)
        others = {**left, longest: left[longest] - 1}
        chosen = fullest_combination({n: c for n, c in others.items() if c}, window - longest)
        chosen[longest] += 1
        times = min(left[length] // needed for length, needed in chosen.items())
        offset = 0
        for length, needed in sorted(chosen.items(), reverse=True):
            runs.append((length << _RANK_BITS | used[length], needed, sequences, offset))
            offset += length * needed
            used[length] += needed * times
            left[length] -= needed * times
            if not left[length]:
                del left[length]
        sequences += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Layout(*columns, sequences)


def _place(length: Column, rank: Column, layout: Layout) -> Column:
    """Sequence and offset of the piece with number ``rank`` among those of its length."""
    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = (c.to_numpy(zero_copy_only=False) for c in (lengths, ranks))
        key = lengths << _RANK_BITS | ranks
        run = np.searchsorted(layout.first, key, "right") - 1
        sequence, slot = np.divmod(key - layout.first[run], layout.per_sequence[run])
        return pa.StructArray.from_arrays(
            [pa.array(layout.sequence[run] + sequence), pa.array(layout.offset[run] + slot * lengths)],
            ["sequence_id", "offset"])

    return place(length, rank)


def pack_whole_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack all ``docs(doc_id, text)`` into sequences of at most 1024 tokens; one row per piece.

    Only documents longer than a sequence are cut.  Null and empty texts hold the
    closing id alone.  Every row is a document of its own, also if it repeats an
    id or has none.  Needs a checkpoint folder (``spark.checkpoint.dir``), where
    the lengths are written once, so that a lost task cannot change them.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = materialize(docs.select("doc_id", "text").mapInArrow(
        _cut_documents(tokenizer_path), f"doc_id {id_type}, piece int, start bigint, length bigint, "
        "ids_crc32 bigint, task int, nth bigint"))
    # A piece's number among all of its length: those of earlier tasks, and those before it in its own.
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("count"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length
    place = _place(F.col("length"), F.col("first") + F.col("nth"), minimum_slack_layout(counts))
    return (pieces.join(first, ["length", "task"]).withColumn("place", place)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def packed_whole_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed whole into sequences of at most 1024 tokens.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_whole_documents(tables.read(spark, data_dir, "documents", "doc_id", "text"), path)
