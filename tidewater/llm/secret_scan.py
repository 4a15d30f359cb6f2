"""Secrets in texts, also inside nested encodings.

Each text is a worklist of layers.  A layer is scanned for secrets, then its URL
escapes, Unicode escapes, base64 tokens and compressed data are unwrapped into
new layers, until no layer yields a new one.  A layer seen before is skipped, so
encodings that reproduce themselves end.  Every layer knows which part of its
parent each character came from, and so each finding is reported as a span of
the original text.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import tables

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
MIN_ASSIGNED_CHARS = 8

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_NESTED_PERCENT = re.compile(r"%(?:25)+(?=[0-9A-Fa-f]{2})")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|(?:\\x[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(rf"""{_UNICODE.pattern}|\\[nrt"'/\\]""")
_ESCAPED = {"n": "\n", "r": "\r", "t": "\t"}
# The shortest secret, an assignment to "token", has 14 characters: 19 in base64.
MIN_BASE64_CHARS = 19
# One long token, or lines of a wrapped one, which may be indented; padding ends either.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{19,}|[A-Za-z0-9+/_-]{4,18}(?=\r?\n[ \t]*[A-Za-z0-9+/_-]))"
                     r"(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_BASE64_PART = re.compile(r"[A-Za-z0-9]{19,}={0,2}")
# Unpacked data is scanned in blocks that share their ends, so that memory is
# bounded and what lies across a border is whole in one of them.
BLOCK_BYTES = 16 << 20
SHARED_BYTES = 1 << 20

Span = tuple[str, int, int]


@dataclass(frozen=True)
class _Piece:
    """Characters of a layer from ``start`` on, and the part of the parent they came from.

    Each stands for ``scale`` characters of the parent; with scale 0 the whole
    part stands for each of them.
    """

    start: int
    source: int
    source_end: int
    scale: int


@dataclass(frozen=True)
class _Layer:
    text: str
    parent: _Layer | None = None
    pieces: tuple[_Piece, ...] = ()

    def original(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that holds these characters."""
        layer = self
        while layer.parent is not None:
            starts = [piece.start for piece in layer.pieces]
            first = layer.pieces[bisect_right(starts, start) - 1]
            last = layer.pieces[bisect_right(starts, end - 1) - 1]
            start = first.source + (start - first.start) * first.scale
            end = last.source + (end - last.start) * last.scale if last.scale else last.source_end
            layer = layer.parent
        return start, end


def secrets(text: str) -> list[Span]:
    """Secrets written plainly in a text: leftmost, non-overlapping within each kind."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED_CHARS]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _unpacker(data: bytes):
    """A new decompressor for data that starts like gzip, zlib, bzip2 or xz; None for anything else."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and not (data[0] * 256 + data[1]) % 31:
        return zlib.decompressobj(47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if data[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    return None


def _unpacked(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Pieces of all compressed streams that follow each other, as far as they can be read."""
    data = next(chunks, b"")
    try:
        while unpacker := _unpacker(data):
            while not unpacker.eof:
                piece = unpacker.decompress(data, SHARED_BYTES)
                data = getattr(unpacker, "unconsumed_tail", b"")
                if piece:
                    yield piece
                elif not data and not unpacker.eof and not (data := next(chunks, b"")):
                    return
            data = unpacker.unused_data.lstrip(b"\0")
            while len(data) < 6 and (more := next(chunks, b"")):
                data = (data + more).lstrip(b"\0")
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        pass


def _blocks(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The same bytes in blocks; each begins with the end of the one before."""
    block, fresh = bytearray(), False
    for piece in pieces:
        block += piece
        fresh = True
        if len(block) >= BLOCK_BYTES:
            yield bytes(block)
            del block[:-SHARED_BYTES]
            fresh = False
    if fresh:
        yield bytes(block)


def _plain_blocks(data: bytes) -> Iterator[bytes]:
    """Blocks of the data after removing all compression around it."""
    chunks, seen = iter([data]), set()
    while True:
        head = next(chunks, b"")
        chunks = chain([head], chunks)
        if head in seen or not _unpacker(head):
            return _blocks(chunks)
        seen.add(head)
        inner = _unpacked(chunks)
        first = list(islice(inner, 2))
        if not first:
            return _blocks(chain([head], chunks))
        # Short contents are held whole, so that deep nesting builds no chain of readers.
        chunks = iter([b"".join(first)]) if len(first) == 1 else chain(first, inner)


def _as_text(data: bytes) -> str:
    """Bytes as text.

    Bytes that are no text are replaced, as secrets can stand between them.
    Data with null bytes is also read as UTF-16 of either byte order.
    """
    encodings = ("utf-8", "utf-16-le", "utf-16-be") if b"\0" in data else ("utf-8",)
    return "\n".join(data.decode(encoding, errors="replace") for encoding in encodings)


def _replaced(layer: _Layer, pattern: re.Pattern, decode, width: int) -> Iterator[_Layer]:
    """The layer with all matches decoded in place; ``width`` source characters per decoded one."""
    text, out, pieces, length, done = layer.text, [], [], 0, 0
    for match in pattern.finditer(text):
        decoded = decode(match[0])
        if not decoded:
            continue
        if match.start() > done:
            pieces.append(_Piece(length, done, match.start(), 1))
            out.append(text[done:match.start()])
            length += match.start() - done
        even = len(decoded) * width == len(match[0])
        pieces.append(_Piece(length, match.start(), match.end(), width if even else 0))
        out.append(decoded)
        length += len(decoded)
        done = match.end()
    if out:
        pieces.append(_Piece(length, done, len(text), 1))
        yield _Layer("".join(out) + text[done:], layer, tuple(pieces))


def _decode_url(escapes: str) -> str:
    return _as_text(bytes.fromhex(escapes.replace("%", "")))


def _compressed_url_layers(layer: _Layer) -> Iterator[_Layer]:
    for match in _URL.finditer(layer.text):
        data = bytes.fromhex(match[0].replace("%", ""))
        if _unpacker(data):
            for block in _plain_blocks(data):
                yield _Layer(_as_text(block), layer, (_Piece(0, *match.span(), 0),))


def _decode_escape(escapes: str) -> str:
    """Characters of escapes as JSON and programming languages write them."""
    if escapes[1] not in "xuU":
        return _ESCAPED.get(escapes[1], escapes[1])
    if escapes.startswith("\\x"):
        return bytes.fromhex(escapes.replace("\\x", "")).decode(errors="replace")
    if escapes.startswith("\\U") or "{" in escapes:
        code = int(escapes[2:].strip("{}"), 16)
        return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"
    return bytes.fromhex(escapes.replace("\\u", "")).decode("utf-16-be", errors="replace")


def _base64_bytes(token: str) -> bytes:
    token = re.sub(r"[\s=]+", "", token).replace("-", "+").replace("_", "/")
    return base64.b64decode(token[:len(token) - (len(token) % 4 == 1)] + "=" * (-len(token) % 4))


def _base64_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Spans of base64 tokens; lines of one width and a shorter last line are one token."""
    for match in _BASE64.finditer(text):
        lines = [m.span() for m in _BASE64_LINE.finditer(text, *match.span())]
        at = 0
        while at < len(lines):
            start, end = lines[at]
            width = end - start
            at += 1
            while at < len(lines) and lines[at][1] - lines[at][0] == width:
                end = lines[at][1]
                at += 1
            # A shorter line with a blank after it is the start of a sentence, unless it is padded.
            if at < len(lines) and lines[at][1] - lines[at][0] < width and (
                    text[lines[at][1] - 1] == "=" or text[lines[at][1]:lines[at][1] + 1] != " "):
                end = lines[at][1]
                at += 1
            if end - start >= MIN_BASE64_CHARS:
                yield start, end


def _base64_layers(layer: _Layer) -> Iterator[_Layer]:
    """A layer for every base64 token that holds text, also when wrapped over lines or in a path."""
    for start, end in _base64_blocks(layer.text):
        parts = [m.span() for m in _BASE64_PART.finditer(layer.text, start, end)]
        whole = b""
        for first, last in dict.fromkeys([(start, end), *parts]):
            data = _base64_bytes(layer.text[first:last])
            if whole and data[:-2] in whole:
                continue  # read as part of the whole token
            if (first, last) == (start, end):
                whole = data
            for block in _plain_blocks(data):
                yield _Layer(_as_text(block), layer, (_Piece(0, first, last, 0),))


def _unwrapped(layer: _Layer) -> Iterator[_Layer]:
    if "%" in layer.text:
        # A percent sign escaped many times over is one escape: its layers differ in nothing else.
        for flat in _replaced(layer, _NESTED_PERCENT, lambda _: "%", 0):
            yield from _replaced(flat, _URL, _decode_url, 3)
            yield from _compressed_url_layers(flat)
        yield from _replaced(layer, _URL, _decode_url, 3)
        yield from _compressed_url_layers(layer)
    if "\\" in layer.text:
        yield from _replaced(layer, _ESCAPE, _decode_escape, 6)
    yield from _base64_layers(layer)


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """Plain secrets of a text, and all secrets including those in nested encodings.

    Both are ordered by start and kind; spans count characters of ``text``,
    the end exclusive.
    """
    def ordered(spans):
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))

    plain = secrets(text)
    found, work = set(plain), [_unwrapped(_Layer(text))]
    seen = {(hash(text), len(text), 0, len(text))}
    while work:  # inner layers first, so that few blocks of a large one are held at a time
        inner = next(work[-1], None)
        if inner is None:
            work.pop()
        elif inner.text:
            key = (hash(inner.text), len(inner.text), *inner.original(0, len(inner.text)))
            if key not in seen:
                seen.add(key)
                found.update((kind, *inner.original(start, end)) for kind, start, end in secrets(inner.text))
                work.append(_unwrapped(inner))
    return ordered(plain), ordered(found)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


@F.arrow_udf(T.StructType([T.StructField("plain", T.StringType()), T.StructField("spans", T.StringType())]))
def _scan_texts(texts: pa.Array) -> pa.Array:
    found = [scan(text or "") for text in texts.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([_joined(plain) for plain, _ in found], pa.string()),
         pa.array([_joined(spans) for _, spans in found], pa.string())], ["plain", "spans"])


def secret_spans(text: Column) -> Column:
    """Struct of two texts, ``plain`` and ``spans``: findings as ``kind:start:end``, comma-joined.

    ``plain`` holds the secrets written in the text itself and ``spans`` adds
    those found inside encodings.  Null and empty texts have none.
    """
    return _scan_texts(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole text of every document."""
    docs = tables.read(spark, data_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found")).select("doc_id", "found.*")
    counts = [F.regexp_count("plain", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("plain").cast("binary"), 256).alias("base_sha256"),
                        "spans")
