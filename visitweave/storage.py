"""Helpers for saving tables, truncating lineage and accessing the file system.

Intermediate data is written under the shared folder set by `spark.checkpoint.dir`, so it survives
executor loss. Paths are resolved by Hadoop, so they can use any file system that Spark can access.
"""

import json
import tempfile
import uuid
from collections.abc import Mapping, Sequence

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from visitweave.session import temporary_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# For tables of mostly timestamps and numbers, which Spark's default codec compresses poorly.
HIGH_COMPRESSION_CODEC = "zstd"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="visitweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, so plans that reuse them don't recompute them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_local_df(
    spark: SparkSession, schema: StructType | str, **columns: Sequence
) -> DataFrame:
    """Create a small DataFrame from Python lists, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(pa.table(columns), schema)


def create_writer(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Create a writer for `path`, which must be a new or empty folder.

    The check includes hidden files, since Spark would commit part files left by a killed job.
    """
    if _list_all_names(rows.sparkSession, path):
        raise FileExistsError(f"{path} isn't empty.")
    return rows.write.mode("append").partitionBy(*partition_by)


def save_new_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Write `rows` as Parquet to a new or empty folder, and read them back."""
    create_writer(rows, path, partition_by).parquet(path, compression=codec)
    saved = rows.sparkSession.read.schema(rows.schema).parquet(path)
    # Partition columns are read last. `to` restores the order, but rebuilds every nested value.
    return saved.to(rows.schema.toNullable()) if partition_by else saved


def materialize_to_parquet(
    rows: DataFrame, prefix: str, codec: str | None = None
) -> DataFrame:
    """Materialize `rows` as a new Parquet table in the shared folder, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning. The shuffle files
    aren't needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return save_new_table(rows, new_work_folder(spark, prefix), codec=codec)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified, including its scheme, so that paths can be compared."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_separate_output(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise ValueError if the output folder contains an input, to keep their files separate."""
    folder = absolute_path(spark, output).rstrip("/") + "/"
    for path in inputs:
        if (absolute_path(spark, path) + "/").startswith(folder):
            raise ValueError(f"The output folder {output} holds the input {path}.")


def _list_all_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in `folder`, or an empty list if it doesn't exist."""
    return sorted(
        name
        for name in _list_all_names(spark, folder)
        if not name.startswith(("_", "."))
    )


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small metadata file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/_{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(
            f"{path} already exists; is another run using the same folder?"
        )


def row_hash(*values: Column) -> Column:
    """Return a 64-bit hash of `values` that is sensitive to which of them are null."""
    return xxhash64(*values, *(value.isNull() for value in values))


def unordered_digest(hashes: Column) -> Column:
    """Aggregate a group's 64-bit hashes into an order-independent digest."""
    return F.sum(hashes.cast("decimal(38, 0)"))


def content_fingerprint(rows: DataFrame) -> str:
    """Return a digest of all rows that is independent of row order and partitioning."""
    columns = [rows[index] for index in range(len(rows.columns))]
    count, digest = rows.agg(F.count("*"), unordered_digest(row_hash(*columns))).first()
    return f"{count}:{digest or 0}"


def find_changed_settings(
    recorded: Mapping[str, object], current: Mapping[str, object]
) -> list[str]:
    """Return the names of `current` settings that differ from the `recorded` JSON values."""
    normalized = json.loads(json.dumps(current))
    return [name for name, value in normalized.items() if recorded.get(name) != value]


def require_same_settings(
    spark: SparkSession, folder: str, settings: Mapping[str, object]
) -> None:
    """Record a folder's build settings on first use, and raise ValueError if they later differ."""
    path = f"{folder}/settings.json"
    if "settings.json" not in list_names(spark, folder):
        write_note(spark, path, json.dumps(settings))
    if changed := find_changed_settings(
        json.loads(read_metadata_file(spark, path)), settings
    ):
        raise ValueError(
            f"{folder} was built with other {', '.join(changed)}; use a new folder."
        )
