"""Text files with exact names: a data source that writes one file per shard.

Every task writes its shard to a staging folder under a name of its own.  When
all have finished, the shards are moved to their final names, so a repeated or
abandoned task leaves nothing behind.  Files are compressed if their suffix
names a compression.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from tidewater.session import run_dir, ship_package
from tidewater.sources.files import DEFAULT_HEADER

DEFAULT_TEMPLATE = "-SSSSS-of-NNNNN"
MANIFEST = "shard_no bigint, file_name string, n_lines bigint"


def shard_name(prefix: str, template: str, suffix: str, shard: int, shards: int) -> str:
    """Name of a shard: runs of ``S`` in the template are its number, runs of ``N`` the number of shards."""
    def number(run: re.Match) -> str:
        return str(shard if run[0][0] == "S" else shards).zfill(len(run[0]))

    return prefix + re.sub("S+|N+", number, template) + suffix


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder given as a path or URI."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), os.path.abspath(path))


@dataclass
class WrittenShard(WriterCommitMessage):
    """A finished shard: its number, where it is staged, and the rows in it."""

    shard: int
    path: str
    rows: int


class ShardWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self._prefix, self._template, self._suffix = (options[k] for k in ("prefix", "template", "suffix"))
        self._header = options["header"]
        self._shards = int(options["shards"])
        self._folder, self._manifest, self._run = (options[k] for k in ("path", "manifest", "run"))

    def _staging(self) -> tuple[fs.FileSystem, str, str]:
        files, folder = open_folder(self._folder)
        return files, folder, f"{folder}/_staging-{self._run}"

    def _write_shard(self, shard: int, batches: Iterator[pa.RecordBatch]) -> WrittenShard:
        files, _, staging = self._staging()
        files.create_dir(staging, recursive=True)
        path = f"{staging}/{shard}-{uuid.uuid4().hex}{self._suffix}"
        rows = 0
        with files.open_output_stream(path, compression="detect") as out:
            out.write(f"{self._header}\n\n".encode())
            for batch in batches:
                rows += batch.num_rows
                out.write("".join([f"{line or ''}\n" for line in batch.column(0).to_pylist()]).encode())
        return WrittenShard(shard, path, rows)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenShard:
        return self._write_shard(TaskContext.get().partitionId(), iterator)

    def commit(self, messages: list[WrittenShard | None]) -> None:
        files, folder, staging = self._staging()
        written = {m.shard: m for m in messages if m}
        rows = []
        for shard in range(self._shards):
            done = written.get(shard) or self._write_shard(shard, iter(()))
            name = shard_name(self._prefix, self._template, self._suffix, shard, self._shards)
            files.move(done.path, f"{folder}/{name}")
            rows.append({"shard_no": shard, "file_name": name, "n_lines": done.rows})
        files.delete_dir(staging)
        files, manifest = open_folder(self._manifest)
        files.create_dir(manifest, recursive=True)
        with files.open_output_stream(f"{manifest}/shards.json") as out:
            out.write("\n".join(map(json.dumps, rows)).encode())

    def abort(self, messages: list[WrittenShard | None]) -> None:
        files, _, staging = self._staging()
        if files.get_file_info(staging).type == fs.FileType.Directory:
            files.delete_dir(staging)


class TextShards(DataSource):
    """Write-only source of one text column; see :func:`write_text_shards`."""

    @classmethod
    def name(cls) -> str:
        return "text_shards"

    def writer(self, schema, overwrite: bool) -> ShardWriter:
        return ShardWriter(dict(self.options))


def write_text_shards(lines: DataFrame, folder: str, prefix: str = "lines", shards: int = 8,
                      template: str = DEFAULT_TEMPLATE, suffix: str = ".txt",
                      header: str = DEFAULT_HEADER) -> DataFrame:
    """Write the first column of ``lines`` into exactly named text files; returns what was written.

    Each file starts with the header and an empty line, then holds one line per
    row; null is an empty line.  An empty template means a single file.  The
    result has ``shard_no, file_name, n_lines`` for every file, also those that
    no row fell to.  Fails if the folder already holds files of these names.
    """
    shards = shards if template else 1
    names = {shard_name(prefix, template, suffix, shard, shards) for shard in range(shards)}
    if shards < 1 or len(names) < shards or any("/" in name for name in names):
        raise ValueError(f"template {template!r} does not name {shards} different files")
    files, plain = open_folder(folder)
    found = files.get_file_info(fs.FileSelector(plain, allow_not_found=True))
    if existing := names & {f.base_name for f in found}:
        raise FileExistsError(f"{folder} already holds {min(existing)}")
    spark = lines.sparkSession
    ship_package(spark)
    spark.dataSource.register(TextShards)
    manifest = run_dir(spark, "text-shards")
    (lines.select(F.col(lines.columns[0]).cast("string").alias("value")).repartition(shards)
     .write.format("text_shards").mode("append").options(
         path=folder if "://" in folder else plain, prefix=prefix, template=template, suffix=suffix,
         header=header, shards=shards, manifest=manifest, run=uuid.uuid4().hex).save())
    return spark.read.schema(MANIFEST).json(manifest)
