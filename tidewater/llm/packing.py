"""Packing of tokenised documents into training sequences of several lengths.

Each task packs the documents of its own partition, so nothing is shuffled.
Documents longer than the longest window are cut into full windows.  What
remains is routed to the tier of the smallest window that holds it and each
tier is packed, cutting documents at window ends.  The unfinished windows of
the tiers then fill the gap of the longest one, from long to short.  Windows of
one length are dealt into step groups that all hold the same number of tokens.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables

WINDOW = 2048
TIERS = (256, 512, 1024, WINDOW)   # window lengths, powers of two
STEP_TOKENS = 16 * WINDOW          # tokens of one step group
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

_CACHED_WORDS = 250_000            # in each of two generations
_ID_BYTES = 4
_PER_PARTITION = 1 << 40           # sequence ids that each partition may use

PIECES = ("doc_id {id}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, tier int, step_group bigint")


class WordTokenizer:
    """Token ids of texts, remembering words already seen.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its space-separated words in order.  Words made of
    plain letters are looked up in lower case, as the tokenizer folds case.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        # Lower-case letters need no normalising and no splitting, which take most of the time.
        self._letters = Tokenizer.from_file(path)
        self._letters.normalizer = None
        self._letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        # Two generations: words that are still in use move on from the older one.
        self._ids: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        known = self._ids
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            if len(known) > _CACHED_WORDS:
                self._older, self._ids = known, {"": b""}
                known = self._ids
            new = self._learn({word for word in words if word not in known})
            return b"".join([known[word] if word in known else new[word] for word in words])

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Encode new words; returns those that are not remembered.

        Most words are rare, so the forms of a word with capitals or a closing
        mark are remembered only once its letters have been seen before.
        """
        known = self._ids
        words -= self._recall(words)
        plain = {word: found for word in words if (found := _plain_parts(word))}
        new = {part for parts in plain.values() for part in parts if part not in known}
        new -= self._recall(new)
        self._encode(self._letters, list(new))
        self._encode(self._tokenizer, [word for word in words if word not in plain])
        rare = {}
        for word, (body, mark) in plain.items():
            if word not in known:
                (rare if body in new else known)[word] = known[body] + known[mark]
        return rare

    def _recall(self, words: set[str]) -> set[str]:
        """Move words over from the older generation; returns those it had."""
        found = {word for word in words if word in self._older}
        for word in found:
            self._ids[word] = self._older[word]
        return found

    def _encode(self, tokenizer, words: list[str]) -> None:
        for word, encoding in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            ids = encoding.ids
            self._ids[word] = struct.pack(f"<{len(ids)}I", *ids)


def _plain_parts(word: str) -> tuple[str, str] | None:
    """A word's letters in lower case and its closing mark, which the tokenizer treats apart.

    None for anything but Latin letters, whose lower case needs no context.
    """
    body, mark = (word[:-1], word[-1]) if word[-1:] in {".", ",", ";", ":", "!", "?"} else (word, "")
    return (body.lower(), mark) if body.isalpha() and max(body) < "ɐ" and "İ" not in body else None


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    # Spark runs one task per core; a thread pool in each would only take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


class _Window:
    """A sequence being filled: its pieces as (document, start, length)."""

    def __init__(self):
        self.pieces: list[tuple[int, int, int]] = []
        self.used = 0

    def add(self, document: int, start: int, length: int) -> None:
        self.pieces.append((document, start, length))
        self.used += length


def pack(lengths: Iterable[tuple[int, int]]) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Pack documents given as (number, tokens) into windows.

    Yields (window length, pieces) with pieces as (document, start, length) in
    order.  Every window is full but the last one, which is padded to the
    longest length; so a whole partition is padded by less than one window.
    """
    open_windows = {tier: _Window() for tier in TIERS}
    for document, tokens in lengths:
        start = 0
        while tokens - start >= WINDOW:
            yield WINDOW, [(document, start, WINDOW)]
            start += WINDOW
        tier = next(t for t in TIERS if t >= tokens - start)
        while start < tokens:
            window = open_windows[tier]
            length = min(tokens - start, tier - window.used)
            window.add(document, start, length)
            start += length
            if window.used == tier:
                yield tier, window.pieces
                open_windows[tier] = _Window()
    last = _Window()
    for tier in reversed(TIERS):
        for document, start, length in open_windows[tier].pieces:
            while length:
                taken = min(length, WINDOW - last.used)
                last.add(document, start, taken)
                start, length = start + taken, length - taken
                if last.used == WINDOW:
                    yield WINDOW, last.pieces
                    last = _Window()
    if last.pieces:
        yield WINDOW, last.pieces


def _pack_partition(tokenizer_path: str):
    def run(batches):
        tokenizer = _tokenizer(tokenizer_path)
        first = TaskContext.get().partitionId() * _PER_PARTITION
        end = struct.pack("<I", END_OF_DOCUMENT)
        documents: dict[int, list] = {}    # number: id, token bytes, tokens not yet emitted
        windows = dict.fromkeys(TIERS, 0)  # finished windows of each length
        rows: list[tuple] = []

        def lengths():
            number = 0
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    ids = tokenizer.encode(text or "") + end
                    documents[number] = [doc_id, ids, len(ids) // _ID_BYTES]
                    yield number, len(ids) // _ID_BYTES
                    number += 1

        for sequence, (tier, pieces) in enumerate(pack(lengths())):
            group = first + windows[tier] * tier // STEP_TOKENS * len(TIERS) + TIERS.index(tier)
            windows[tier] += 1
            offset = 0
            for number, start, length in pieces:
                document = documents[number]
                ids = memoryview(document[1])[start * _ID_BYTES:(start + length) * _ID_BYTES]
                rows.append((document[0], start, length, zlib.crc32(ids), len(document[1]) // _ID_BYTES,
                             first + sequence, offset, tier, group))
                offset += length
                document[2] -= length
                if not document[2]:
                    del documents[number]
            if len(rows) >= 10_000:
                yield rows
                rows = []
        yield rows
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack all ``docs(doc_id, text)`` into sequences; one row per piece of a document.

    Null texts are empty: they hold the closing id alone.  Rows that repeat an
    id, or have none, are packed as documents of their own.  The rows of a
    partition are packed in their order, so a file scan gives the same
    sequences when a task is repeated.  ``tier`` is the length of the sequence
    and ``step_group`` numbers the groups of :data:`STEP_TOKENS` tokens.
    """
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())
    names = [column.split()[0] for column in schema.split(", ")]
    pack_rows = _pack_partition(tokenizer_path)

    def run(batches):
        seen = []

        def typed():
            for batch in batches:
                seen[:] = [batch.schema.field(0).type]
                yield batch

        for rows in pack_rows(typed()):
            if rows:
                types = [seen[0], *[pa.int64()] * 6, pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(tables.read(spark, data_dir, "documents", "doc_id", "text"), path)
