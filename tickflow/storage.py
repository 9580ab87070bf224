"""Helpers for small files and scratch tables on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tickflow.session import is_local

_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a path or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or ()
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def move(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"could not move {path} to {new_path}")


def get_filesystem_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of a path's file system, such as ``file``, ``hdfs`` or ``s3a``."""
    return _get_filesystem_and_path(spark, path)[0].getUri().getScheme()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a report or a notification."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickflow-"))
    return sc.getCheckpointDir()


def create_temp_directory(spark: SparkSession) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    path = f"{shared_folder(spark).rstrip('/')}/tickflow-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def folder_kept_on_failure(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique directory path under ``parent`` and delete it on exit, unless the block raises."""
    path = f"{parent}/{uuid.uuid4().hex}"
    yield path
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table that survives executor loss, and read it back.

    This truncates the lineage and gives Spark accurate size statistics: a later join broadcasts the table if it
    is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise. The ``partition_by`` column comes
    last in the schema, and filters on it benefit from partition pruning.
    """
    spark = rows.sparkSession
    scratch_dir = create_temp_directory(spark)
    rows.write.parquet(f"{scratch_dir}/rows", partitionBy=partition_by)
    table = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _SCRATCH_FOLDERS[table] = scratch_dir
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables created by ``materialize``; they must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if scratch_dir := _SCRATCH_FOLDERS.pop(table, None):
            fs, hadoop_path = _get_filesystem_and_path(table.sparkSession, scratch_dir)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)
