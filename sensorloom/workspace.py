"""Shared storage for job checkpoints and intermediate tables.

All file access uses the Hadoop FileSystem API, so a path may point to any storage system that the
cluster can reach. This module never deletes data: cleanup is left to the storage retention policy.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory that is shared by all executors and survives executor loss.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only a local session falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="sensorloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the shared root."""
    slug = re.sub(r"[^A-Za-z0-9]+", "-", label).strip("-")
    return f"{get_shared_root(spark)}/sensorloom/{slug}-{uuid.uuid4().hex[:12]}"


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast only if it is small.
    """
    return store(rows, generate_unique_path(rows.sparkSession, label), partition_by)


class Folder:
    """A Hadoop FileSystem directory, with helpers for listing, renaming and small JSON files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with ``prefix``."""
        statuses = self._files.globStatus(self._child(f"{prefix}*"))
        if statuses is None:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(path.rpartition("/")[2] for path in self._lines(paths))

    def listing(self) -> str:
        """Return the path, size and modification time of each entry, or of this single file."""
        entries = "\n".join(sorted(self._lines(self._files.listStatus(self._root))))
        return re.sub(r"access_time=\d+", "", entries)

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of an entry, or of the whole directory by default."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def matching_size(self, pattern: str) -> int:
        """Return the total size in bytes of the entries that Spark reads for a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or ()
        return sum(
            self._files.getContentSummary(entry.getPath()).getLength()
            for entry in statuses
        )

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def write_note(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        output_stream = self._files.create(self._child(temp_name), False)
        try:
            output_stream.write(json.dumps(content).encode())
        finally:
            output_stream.close()
        self.rename(temp_name, name)

    def read_note(self, name: str) -> Any:
        input_stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(input_stream.readAllBytes()))
        finally:
            input_stream.close()

    def _lines(self, java_array) -> list[str]:
        """Convert a Java array to strings in bulk, avoiding a Py4J call per element."""
        seq = getattr(self._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
            java_array
        )
        return seq.mkString("\n").splitlines()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")
