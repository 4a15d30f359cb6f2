"""Session settings and shared scratch locations.

Jobs that write intermediate tables, stream checkpoints or dead-letter
folders put them under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  A machine-local temporary folder would vanish
with the executor that wrote it, so only sessions on one machine use one.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine may go without: it gets a temporary folder.  On a
    cluster the folder must be configured, as all executors have to reach it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    context = spark.sparkContext
    if not root:
        root = context.getCheckpointDir()
    if not root and context.master.startswith("local") and "cluster" not in context.master:
        root = tempfile.mkdtemp(prefix="tidewater-checkpoints-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a shared folder for "
            "checkpoints and intermediate tables"
        )
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the configured checkpoint folder, or ``default`` only if none is set."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        spark.conf.set(CHECKPOINT_CONF, default)
        root = default
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def accept_repeated_fields(spark: SparkSession) -> None:
    """Decode JSON objects that repeat a field; the last one counts, as JSON parsers usually have it.

    Every reader of JSON texts calls this, so that they decode alike in any session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where a plan reads the same expensive input in two branches (for
    example rows and their per-bucket summary), and where rows must not be
    computed twice; it also cuts the lineage, so a lost executor does not force
    recomputing the input.  Streams are returned as they are.
    """
    if df.isStreaming:
        return df
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextlib.contextmanager
def finished_shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each step once the step is done.

    For jobs of many steps that each end in a checkpoint: their shuffle files
    would otherwise stay on the executors' disks until the driver's next garbage
    collection.  Frames made here should not be run twice, as Spark would have
    to shuffle again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python on executors (pandas functions, stateful stream
    functions) refer to functions of this package.  Spark sends an archive of
    it to every executor once per application, so that nothing has to be
    installed there.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)


# Settings for large inputs on a cluster.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and turns joins into
# broadcasts at run time once a side is measured small; RocksDB keeps large
# streaming state (seen message ids, open windows) off the JVM heap.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None,
                         overwrite: bool = False) -> dict[str, str]:
    """Apply :data:`SCALE_SETTINGS` to a session, keeping values already set unless ``overwrite``.

    ``shuffle_partitions`` should be about the largest stage's shuffle bytes
    divided by 200 MB, so that every partition fits in executor memory; adaptive
    execution then merges the small ones.  Returns the settings applied.
    """
    applied = {}
    wanted = dict(SCALE_SETTINGS)
    if shuffle_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in wanted.items():
        if overwrite or spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
