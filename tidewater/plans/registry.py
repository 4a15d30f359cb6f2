"""A stored registry of persons with their current and earlier names.

Person files arrive in any order, some more than once.  The registry keeps the
accepted lines and, derived from them, one row per version of a person's name.
Both are only ever appended to.  A load counts once its last step, the list of
loads, is written; what an interrupted load left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tidewater.session import materialize

SHARDS = 32            # persons are dealt over so many parts, and a load renews those it touches
BLOCK_LINES = 100_000  # line numbers whose rows of one person are put in order by one task

_TABLES = {
    "lines": "ssn string, line_id bigint, firstname string, lastname string, load string, shard int",
    "versions": "ssn string, version bigint, firstname string, lastname string, from_line_id bigint, "
                "to_line_id bigint, n_lines bigint, load string, shard int",
}
_LOADS = "load_no bigint, load string, shard int"
REGISTRY_COLUMNS = ("ssn", "version", "firstname", "lastname", "from_line_id", "to_line_id", "n_lines")


def name_versions(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Runs of equal names of each person in ``lines(ssn, line_id, firstname, lastname)``.

    Rows are put in order within blocks of line numbers; one row per block then
    carries the version number on, so a person with very many rows spreads over
    many tasks.
    """
    lines = lines.select("ssn", "line_id", F.struct("firstname", "lastname").alias("name"),
                         F.floor(F.col("line_id") / block_lines).alias("block"))
    in_order = Window.partitionBy("ssn", "block").orderBy("line_id")
    previous = F.lag("name").over(in_order)
    changed = (previous.isNotNull() & ~previous.eqNullSafe(F.col("name"))).cast("bigint")
    lines = lines.withColumn("changed", changed)

    place = F.struct("line_id", "name")
    blocks = lines.groupBy("ssn", "block").agg(
        F.sum("changed").alias("changes"), F.min(place).alias("first"), F.max(place).alias("last"))
    by_block = Window.partitionBy("ssn").orderBy("block")
    before = F.lag("last").over(by_block)
    opens = (before.isNull() | ~before["name"].eqNullSafe(F.col("first.name"))).cast("bigint")
    blocks = blocks.withColumn("opens", opens).select(
        "ssn", "block", (F.sum(F.col("opens") + F.col("changes")).over(by_block) - F.col("changes")).alias("reached"))

    versions = (lines.withColumn("within", F.sum("changed").over(in_order)).join(blocks, ["ssn", "block"])
                .groupBy("ssn", (F.col("reached") + F.col("within")).alias("version"))
                .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n_lines")))
    following = versions.select("ssn", (F.col("version") - 1).alias("version"),
                                F.col("first.line_id").alias("to_line_id"))
    return versions.join(following, ["ssn", "version"], "left").select(
        "ssn", "version", "first.name.firstname", "first.name.lastname",
        F.col("first.line_id").alias("from_line_id"), "to_line_id", "n_lines")


def create_registry(spark: SparkSession, name: str) -> None:
    """Create the tables ``name_lines``, ``name_versions`` and ``name_loads`` if they are missing."""
    for table, columns in _TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_{table} ({columns}) USING parquet PARTITIONED BY (load, shard)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_loads ({_LOADS}) USING parquet")


def merge_persons(persons: DataFrame, name: str) -> None:
    """Merge valid rows ``persons(line_id, ssn, firstname, lastname)`` into the registry ``name``.

    Lines that it already has change nothing.  Versions are derived anew for the
    shards that new lines fall into.  Run one load of a registry at a time.
    """
    spark = persons.sparkSession
    create_registry(spark, name)
    load, loads = uuid.uuid4().hex, spark.table(f"{name}_loads")
    known = spark.table(f"{name}_lines").join(loads.select("load", "shard").distinct(), ["load", "shard"], "left_semi")
    rows = (persons.select("ssn", "line_id", "firstname", "lastname", F.lit(load).alias("load"),
                           F.pmod(F.xxhash64("ssn"), F.lit(SHARDS)).cast("int").alias("shard"))
            .dropDuplicates(["line_id", "ssn"]))
    unseen = materialize(rows.join(known, ["shard", "ssn", "line_id"], "left_anti").select(*rows.columns))
    touched = unseen.select("shard").distinct()
    if touched.isEmpty():
        return
    lines = known.select(*rows.columns).join(touched, "shard", "left_semi").unionByName(unseen)
    versions = name_versions(lines).select(
        "*", F.lit(load).alias("load"), F.pmod(F.xxhash64("ssn"), F.lit(SHARDS)).cast("int").alias("shard"))
    # Dealt by range, so that a shard has few files and a person with very many rows several.
    unseen.repartitionByRange("shard", "ssn", "line_id").write.insertInto(f"{name}_lines")
    versions.repartitionByRange("shard", "ssn", "version").write.insertInto(f"{name}_versions")
    number = loads.agg(F.coalesce(F.max("load_no"), F.lit(0)) + 1).first()[0]
    touched.select(F.lit(number).alias("load_no"), F.lit(load).alias("load"), "shard").coalesce(1).write.insertInto(
        f"{name}_loads")


def read_registry(spark: SparkSession, name: str) -> DataFrame:
    """The registry as of its last load: one row per person and version."""
    newest = spark.table(f"{name}_loads").groupBy("shard").agg(F.max_by("load", "load_no").alias("load"))
    return (spark.table(f"{name}_versions").join(newest, ["load", "shard"], "left_semi").select(*REGISTRY_COLUMNS))
