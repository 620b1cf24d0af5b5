"""Utilities for managing directories and intermediate tables on the cluster's shared file system."""

from __future__ import annotations

import functools
import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from changefold.session import is_local, session_setting

WORK_DIR_ENV_VAR = "CHANGEFOLD_WORK_DIR"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


class Folder:
    """A directory on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(self.path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, prefix: str) -> list[str]:
        """List entry names starting with ``prefix``, truncated at any comma. Empty if the directory is missing."""
        if not self.exists():
            return []
        # Fetch all paths as a single string to avoid one Py4J call per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return re.findall(rf"/({re.escape(prefix)}[^/,]*)[,}}]", listing)

    def rename(self, target: Folder) -> None:
        """Move the directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._make_path(self._path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @classmethod
    @contextmanager
    def temporary(
        cls, spark: SparkSession, inside: Folder | None = None
    ) -> Iterator[Folder]:
        """Create a temporary directory under ``inside`` (default: the work directory) and delete it on exit."""
        folder = (
            inside.child(uuid.uuid4().hex)
            if inside
            else cls(spark, new_work_path(spark, "scratch"))
        )
        folder.create()
        try:
            yield folder
        finally:
            folder._files.delete(folder._path, True)


def new_work_path(spark: SparkSession, label: str) -> str:
    """An unused path under the shared folder that ``spark.checkpoint.dir`` names.

    A local session may leave that unset; the environment variable ``CHANGEFOLD_WORK_DIR`` then applies, or else
    Spark's warehouse folder.
    """
    return f"{_shared_root(spark)}/changefold/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back using ``spark`` (default: its own session).

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size
    statistics for downstream joins.
    """
    spark = spark or rows.sparkSession
    return _write_and_read_back(rows, _intermediate_path(spark), spark)


def keeps_only_result[**P](
    compute: Callable[Concatenate[DataFrame, P], DataFrame],
) -> Callable[Concatenate[DataFrame, P], DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and then delete its intermediate tables."""

    @functools.wraps(compute)
    def wrapper(rows: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = _intermediate_path(spark)
        with discarding_intermediates(spark):
            return _write_and_read_back(compute(rows, *args, **kwargs), path, spark)

    return wrapper


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the ``with`` block instead of waiting for garbage collection."""
    with session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        yield


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by ``materialize`` inside the ``with`` block."""
    with Folder.temporary(spark) as folder:
        token = _scratch_folder.set(folder.path)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _intermediate_path(spark: SparkSession) -> str:
    scratch_dir = _scratch_folder.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_work_path(spark, "intermediate")
    )


def _write_and_read_back(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return (
        root
        or os.environ.get(WORK_DIR_ENV_VAR)
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")
