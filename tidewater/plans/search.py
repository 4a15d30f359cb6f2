"""A stored word index over the text files, for searches that read little of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import words_of
from tidewater.plans.text import text_lines
from tidewater.session import run_dir

SHELVES = 64  # folders of a stored index; a word lies in exactly one
INDEX_COLUMNS = ("word", "file_name", "count", "first_line_no", "n_files", "weight")


def _shelf(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHELVES)).cast("int")


def word_index(lines: DataFrame) -> DataFrame:
    """Where each lower-cased word of ``lines(file_name, line_no, text)`` occurs, one row per word and file.

    ``weight`` is the word's count in the file times the logarithm of the share
    of files that hold it, turned round: 0 for a word found in every file.
    Files without any word count as files.
    """
    words = lines.select("file_name", "line_no", F.explode(words_of(F.col("text"))).alias("word"))
    places = words.groupBy(F.lower("word").alias("word"), "file_name").agg(
        F.count(F.lit(1)).alias("count"), F.min("line_no").alias("first_line_no"))
    # Counted apart and joined, as a window would gather all files of a common word in one task.
    spread = places.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    files = lines.select(F.count_distinct("file_name")).scalar()
    return (places.join(spread, "word")
            .withColumn("weight", F.col("count") * F.ln(files / F.col("n_files")))
            .select(*INDEX_COLUMNS))


def store_index(index: DataFrame, folder: str) -> None:
    """Write a :func:`word_index` to a new ``folder``, dealt by word over :data:`SHELVES` sub-folders.

    Rows are in order of word within each file, so Parquet's statistics lead to
    the few row groups that hold one.  A word of very many files spreads over several.
    """
    shelved = index.withColumn("shelf", _shelf(F.col("word")))
    (shelved.repartitionByRange("shelf", "word", "file_name").sortWithinPartitions("shelf", "word", "file_name")
     .write.partitionBy("shelf").parquet(folder))


def stored_index(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the index in ``folder``."""
    schema = ("word string, file_name string, count bigint, first_line_no bigint, n_files bigint, "
              "weight double, shelf int")
    return spark.read.schema(schema).parquet(folder).select(*INDEX_COLUMNS)


def find_word(spark: SparkSession, folder: str, word: str) -> DataFrame:
    """The index rows of one word, most telling files first; reads one sub-folder only."""
    word = F.lower(F.lit(word))
    rows = spark.read.parquet(folder).where((F.col("shelf") == _shelf(word)) & (F.col("word") == word))
    return rows.select(*INDEX_COLUMNS).orderBy(F.desc("weight"), "file_name")


def text_search_index(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The stored index over all text lines; without ``folder``, in a new one under the checkpoint folder."""
    folder = folder or run_dir(spark, "word-index")
    store_index(word_index(text_lines(spark, data_dir, "file_name", "line_no", "text")), folder)
    return stored_index(spark, folder)
