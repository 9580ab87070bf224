"""Batch and streaming readers for Parquet inputs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros
from pyspark.sql.types import StructType

from tickflow import storage
from tickflow.functions.times import DAY_MS
from tickflow.sources.schemas import TABLE_SCHEMAS

_FILE_MTIME_COLUMN = "_metadata.file_modification_time"
# Spark does not split files below _MIN_SPLIT_BYTES, but far less compressed JSON already justifies a separate task.
_MIN_SPLIT_BYTES = 4 * 2**20
_JSON_BYTES_PER_TASK = 2**17


@dataclass(frozen=True)
class Dates:
    """An inclusive range of UTC dates in ISO format, e.g. ``2025-03-01``. Either bound may be omitted."""

    first_date: str | None = None
    last_date: str | None = None

    def select(self, df: DataFrame, lead_in_ms: int = 0) -> DataFrame:
        """Filter to event times in the range or up to ``lead_in_ms`` before it. The filter is pushed down to the scan."""
        if self.first_date:
            df = df.filter(
                col("event_time_ms") >= _midnight_ms(self.first_date) - lead_in_ms
            )
        if self.last_date:
            df = df.filter(col("event_time_ms") < _midnight_ms(self.last_date) + DAY_MS)
        return df


def _midnight_ms(iso_date: str) -> int:
    return (date.fromisoformat(iso_date) - date(1970, 1, 1)).days * DAY_MS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_json_column(schema: StructType) -> bool:
    return "msg_value" in schema.names or "payload" in schema.names


def repartition_for_parsing(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Repartition a small JSON input whose few splits would leave most cores idle during parsing."""
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_in_bytes // _JSON_BYTES_PER_TASK,
    )
    n_splits = size_in_bytes // _MIN_SPLIT_BYTES + 1
    return df.repartition(n_tasks, "seq") if n_tasks > 2 * n_splits else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed table from the Parquet file or directory ``<name>.parquet`` in ``data_dir``."""
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return (
        repartition_for_parsing(df, storage.size_in_bytes(spark, path))
        if has_json_column(TABLE_SCHEMAS[name])
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, **options: int | str
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a directory, as a streaming DataFrame."""
    if storage.is_file(spark, path):
        # The file stream source only accepts directories and globs, so match a single file with a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def skip_existing_files(stream: DataFrame, path: str, bookmark_path: str) -> DataFrame:
    """Filter a file stream to files modified after those already in ``path``.

    The cutoff is persisted at ``bookmark_path``, so a restart does not skip files that arrived in the meantime.
    """
    spark = stream.sparkSession
    if not storage.exists(spark, f"{bookmark_path}/_SUCCESS"):
        existing_df = spark.read.schema(stream.schema).parquet(path)
        max_mtime_us = coalesce(unix_micros(F.max(_FILE_MTIME_COLUMN)), lit(-1))
        existing_df.agg(max_mtime_us.alias("newest_us")).write.mode("append").parquet(
            bookmark_path
        )
    cutoff_us = spark.read.parquet(bookmark_path).agg(F.min("newest_us")).first()[0]
    return stream.filter(unix_micros(_FILE_MTIME_COLUMN) > cutoff_us)
