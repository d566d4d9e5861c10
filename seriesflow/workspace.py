"""File system helpers and intermediate table management for the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scratch_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_in_scope", default=None
)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on any storage Spark supports."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, location = hadoop_path(spark, path)
    return file_system.exists(location)


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system rather than HDFS or an object store."""
    return hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker in a folder that was not written by a DataFrame writer."""
    file_system, marker = hadoop_path(spark, f"{folder}/_SUCCESS")
    file_system.createNewFile(marker)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    file_system, location = hadoop_path(spark, folder)
    if not file_system.exists(location):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(location)
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, location = hadoop_path(spark, folder)
    return file_system.getContentSummary(location).getLength()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file from the driver to avoid a Spark job. Fails if the file exists."""
    file_system, location = hadoop_path(spark, path)
    with closing(file_system.create(location, False)) as stream:
        stream.write(text.encode())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seriesflow-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/seriesflow/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_path: str | None, prefix: str
) -> str:
    """Return ``output_path`` if given, otherwise a new scratch path."""
    return str(output_path) if output_path else new_scratch_folder(spark, prefix)


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to a Parquet table in the shared folder and read it back.

    This truncates lineage, survives executor loss and, unlike an RDD checkpoint, preserves
    column pruning and predicate pushdown. The table is deleted when the enclosing
    :func:`scratch_scope` exits, or on application exit if there is no active scope.
    """
    spark = frame.sparkSession
    path = new_scratch_folder(spark, "scratch")
    frame.write.partitionBy(*partition_by).parquet(path)
    scratch_paths = _scratch_in_scope.get()
    if scratch_paths is None:
        file_system, location = hadoop_path(spark, path)
        file_system.deleteOnExit(location)
    else:
        scratch_paths.append(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables that :func:`materialize` creates in the block and delete them on exit."""
    scratch_paths: list[str] = []
    token = _scratch_in_scope.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for path in scratch_paths:
            file_system, location = hadoop_path(spark, path)
            file_system.delete(location, True)
