"""Rule-based cleaning that looks at lines first and at documents afterwards.

Lines that look like navigation, boilerplate or symbol noise are removed, and a
document is rejected when too little of it remains.  Everything is built from
Spark's own functions, so texts never leave the JVM, and every rule looks at
one document at a time, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables

MIN_WORDS = 10                # documents with fewer words fail
MAX_REPEATED_PERCENT = 20     # so do those with more of their words in repeated runs
RUN_WORDS = 5
MIN_KEPT_SHARE = 0.5          # share of a document's characters that its good lines must hold

MAX_SYMBOL_SHARE = 0.1        # symbols per character of a line
MAX_CAPITAL_SHARE = 0.5       # capitals per character, in lines of some length
SHOUTED_CHARS = 20
MAX_UNPUNCTUATED_CHARS = 20   # a longer line needs a punctuation mark
MAX_SEPARATORS = 2            # bars, arrows and bullets between the links of a menu

SPACE = r"[\x20\x09-\x0D]+"
NOT_A_SYMBOL = r"[^#*$%&|<>]+"
PUNCTUATION = r"[.!?:;,\"'»”。！？…)]"
SEPARATOR = r"[\x20\x09](?:\||>|»|•|·|::)[\x20\x09]"
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "accept cookies", "accept all cookies", "use of cookies", "javascript is disabled",
    "enable javascript", "lorem ipsum", "subscribe to our newsletter", "skip to content",
    "skip to main content",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where lambdas inside refer to it."""
    return F.transform(F.array(value), body)[0]


def _count(value: Column) -> Column:
    return value.cast("bigint")


def words(text: Column) -> Column:
    """The words of a text: everything between white space."""
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(found: Column) -> Column:
    """How many words lie in runs of five words that occur at least twice."""

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(
            starts, zero,
            lambda done, at: F.struct(
                (at + RUN_WORDS).alias("end"),
                (done["words"] + at + RUN_WORDS - F.greatest(done["end"], at)).alias("words")),
            lambda done: done["words"])

    def repeated_starts(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        # Equal runs lie next to each other once sorted.
        return _let(placed, lambda order: F.sort_array(F.transform(
            F.filter(order, lambda x, i: (F.get(order, i - 1)["run"] == x["run"])
                     | (F.get(order, i + 1)["run"] == x["run"])),
            lambda x: x["at"])))

    def count(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - RUN_WORDS),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(RUN_WORDS)]))
        return F.when(F.size(hashes) <= RUN_WORDS, 0).otherwise(_let(runs, lambda r: F.when(
            F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(repeated_starts(r)))))

    return _let(F.transform(found, lambda word: F.xxhash64(word)), count)


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    length = F.length(line)
    symbols = F.length(F.regexp_replace(line, NOT_A_SYMBOL, ""))
    capitals = F.length(F.regexp_replace(line, r"[^\p{Lu}]+", ""))
    return ((symbols <= length * MAX_SYMBOL_SHARE)
            & ((length < SHOUTED_CHARS) | (capitals <= length * MAX_CAPITAL_SHARE))
            & ((length <= MAX_UNPUNCTUATED_CHARS) | line.rlike(PUNCTUATION))
            & (F.regexp_count(line, F.lit(SEPARATOR)) <= MAX_SEPARATORS)
            & ~_let(F.lower(line), lambda low: reduce(or_, [low.contains(p) for p in BOILERPLATE])))


def clean_lines(text: Column) -> Column:
    """The text without its failing lines; null and empty texts give an empty text."""
    return F.array_join(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), good_line), "\n")


def line_quality(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of ``docs(doc_id, text)`` and the verdict.

    ``kept`` is false for documents that fail the base rules on their words, and
    for those whose good lines hold less than half of their characters.  One
    row per input row; null and empty texts have no words and are not kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", text.alias("text"), words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = found.select(
        "doc_id", _count(F.size("words")).alias("n_words"),
        _count(F.length(F.array_join("words", ""))).alias("word_chars"),
        _count(F.length(F.regexp_replace("text", NOT_A_SYMBOL, ""))).alias("n_symbols"),
        _let(lines, lambda x: _count(F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
        _count(repeated_words(F.col("words"))).alias("n_repeat_words"),
        F.length(clean_lines(F.col("text"))).alias("clean_chars"), F.length("text").alias("chars"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("clean_chars") >= MIN_KEPT_SHARE * F.col("chars"))).alias("kept"))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the keep-or-reject verdict of every document."""
    return line_quality(tables.read(spark, data_dir, "documents", "doc_id", "text"))
