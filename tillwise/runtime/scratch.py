"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillwise.errors import ConfigurationError
from tillwise.runtime.files import ManagedFolder

_scope: ContextVar[list[Callable] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_folder = ManagedFolder(spark, Path(tempfile.gettempdir()).as_uri(), "tillwise")
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder, deleted on scope exit or, outside a scope, on application exit."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "tillwise")
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up the scratch folders and `persist_to_disk` results created in the block.

    Use for work that writes its results elsewhere before exit, such as a refresh or micro-batch.
    """
    cleanup_callbacks: list[Callable] = []
    token = _scope.set(cleanup_callbacks)
    try:
        yield
    finally:
        _scope.reset(token)
        for cleanup in cleanup_callbacks:
            cleanup()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action instead of waiting for garbage collection.

    Use for a chain of materialized steps, whose shuffle files would accumulate on executor disks.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def zstd_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for ``df`` that uses Zstandard, since Snappy compresses IDs poorly."""
    return df.write.option("compression", "zstd")


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using the ``spark`` session if given.

    This truncates the lineage and survives executor loss. Later steps benefit from column pruning,
    and Spark knows the table's actual size when deciding whether to broadcast it.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    zstd_writer(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def persist_to_disk(df: DataFrame) -> DataFrame:
    """Eagerly persist ``df`` to executor disks until the enclosing scope exits.

    Unlike `materialize`, this preserves partitioning, so several jobs can share one shuffle.
    Partitions on a lost executor are recomputed.
    """
    persisted_df = df.persist(StorageLevel.DISK_ONLY)
    scope = _scope.get()
    if scope is not None:
        scope.append(lambda: persisted_df.unpersist(blocking=True))
    # Spark only reuses the partitioning once the cache is populated.
    persisted_df.count()
    return persisted_df
