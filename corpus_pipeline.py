"""Pipeline from raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  Its result is written
to the shared checkpoint folder and read again, so a lost executor costs no
more than the stage that runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    decontamination, line_dedup, near_duplicates, packing, tables, toxicity,
)
from tidewater.session import materialize, run_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    labels = tables.read(spark, sf_dir, "labels", "doc_id", "toxic")
    train = ~tables.held_out(F.col("doc_id"))
    model = toxicity.train(docs.where(train), labels.where(train))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that ten or more documents share from all but the first of them."""
    tables.prepare(spark)
    kept = line_dedup.drop_shared_lines(docs, keep_first=True)
    return (kept.withColumn("text", F.col("lines.kept"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` of each row's own, written once so that the keys stay the same."""
    return materialize(docs.withColumn("row_key", F.monotonically_increasing_id()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates, also where ids are missing or repeated."""
    tables.prepare(spark)
    keyed = with_row_keys(docs)
    classes = near_duplicates.near_duplicate_classes(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    first = (keyed.select("row_key", "doc_id")
             .join(classes.select(F.col("doc_id").alias("row_key"), "class_id"), "row_key").groupBy("class_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")))
    return keyed.join(first.select("first.row_key"), "row_key", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, whatever their ids."""
    benchmark = tables.read(spark, sf_dir, "benchmark", "item_id", "text")
    keyed = with_row_keys(docs)
    found = decontamination.contamination(keyed.select(F.col("row_key").alias("doc_id"), "text"), benchmark)
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("row_key"))
    return keyed.join(hit, "row_key", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    tables.prepare(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed sequences."""
    tables.prepare(spark)
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(tables.table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
