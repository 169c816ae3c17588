"""Session helpers: shared work locations and table access."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from . import schemas


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and outputs below it so
    that they survive the loss of an executor.  When a session has none (a
    local run or a test), a private folder is made and registered once.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique location below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (no footer inference)."""
    reader = spark.read
    declared = schemas.TABLES.get(name)
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table, one file or a folder of files, as a stream.

    All new files form one micro-batch: its tasks share the files, and no row is late only because the
    file source lists a table's files in another order than they were filled.  ``max_files_per_trigger``
    cuts them into several.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def located(spark: SparkSession, path: str):
    """The file system that holds ``path``, of any kind that Hadoop can reach, and the path there."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    files, p = located(spark, path)
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    files, p = located(spark, path)
    return files.exists(p)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority that listed files show."""
    files, p = located(spark, path)
    return files.makeQualified(p).toString()


def ship_by_value(module) -> None:
    """Send a module's functions to Python workers by value inside each task.

    Modules whose functions run on executors (``mapInArrow``, pandas UDFs)
    call this once, so executors do not need the package installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
