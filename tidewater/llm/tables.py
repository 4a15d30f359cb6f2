"""Readers and samples of the corpus tables shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ship_package
from tidewater.sources.tables import table_path


# Rows that executors hand to Python at a time.  Texts may be long, and a worker
# holds all texts of a batch in memory.
BATCH_ROWS = 500


def prepare(spark: SparkSession) -> None:
    """Let the session run this package's functions on executors, in batches of bounded memory."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, only the named columns, in a session that is prepared."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sample_ids(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` distinct keys, spread evenly by hash and the same in every run."""
    return (rows.select(key).where(F.col(key).isNotNull()).distinct()
            .orderBy(F.xxhash64(key), key).limit(size))
