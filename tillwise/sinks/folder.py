"""A Parquet folder sink that publishes multiple result tables atomically.

Spark has no multi-table commits, and overwriting in place exposes partial writes. Each job instead
writes to a new folder under ``data/``, then adds a small manifest to ``releases/`` that lists each
table's data folders. Readers use the latest release. Published files are never modified or deleted,
so readers keep a consistent snapshot and a failed job needs no recovery.
"""

import datetime
import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.errors import MissingTableError, PublishError
from tillwise.runtime.concurrency import map_concurrently
from tillwise.runtime.database import validate_identifier
from tillwise.runtime.files import HadoopFileSystem, ManagedFolder
from tillwise.runtime.scratch import zstd_writer, create_scratch_folder
from tillwise.runtime.session import create_empty_dataframe
from tillwise.sinks.base import align_to_schema
from tillwise.sinks.partitioning import GRAINS, partition_by_date

# A partition with this many folders is compacted into one on the next append.
MAX_FOLDERS_PER_PARTITION = 32

_PARTITION_COLUMN = "part"
_NO_PARTITION = "none"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema, the SQL partition expression and each partition's folders."""

    schema: dict
    partition_by: str | None
    folders: Mapping[str, list[str]]

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def partition(self) -> Column:
        return F.coalesce(
            F.expr(self.partition_by or "NULL").cast("string"), F.lit(_NO_PARTITION)
        )


@dataclass(frozen=True)
class Release:
    """A consistent snapshot of all tables. ``marks`` holds each feed's last committed batch ID."""

    spark: SparkSession
    root: str
    number: int
    tables: Mapping[str, StoredTable]
    marks: Mapping[str, int]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        table = self._table(name)
        paths = [
            f"{self.root}/data/{folder}"
            for partition, folders in table.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        if not paths:
            return create_empty_dataframe(self.spark, table.columns)
        return self.spark.read.schema(table.columns).parquet(*paths)

    def read_days(
        self, name: str, start_date: datetime.date, end_date: datetime.date
    ) -> DataFrame:
        """Read rows from ``start_date`` to ``end_date`` inclusive, pruning date partitions."""
        table, partitions = self._table(name), None
        if table.partition_by in (partition_by_date(grain=grain) for grain in GRAINS):
            # Partitions are named by their ISO start date, so the names sort chronologically.
            first_partition = max(
                (day for day in table.folders if day <= start_date.isoformat()),
                default="",
            )
            partitions = {
                day
                for day in table.folders
                if first_partition <= day <= end_date.isoformat()
            }
        return self.read(name, partitions).filter(
            F.col("date").between(start_date, end_date)
        )

    def includes(self, feed: str, batch_id: int) -> bool:
        """Return whether the given batch of ``feed`` is already committed in this release."""
        return feed in self.marks and self.marks[feed] >= batch_id

    def partitions_of(self, name: str, rows: DataFrame) -> set[str]:
        """Return the partition values (dates or buckets) that ``rows`` map to in table ``name``."""
        partitions_df = rows.select(self._table(name).partition).distinct()
        return {row[0] for row in partitions_df.collect()}

    def _table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise MissingTableError(f"table {name} is not published in {self.root}")
        return self.tables[name]


class DraftRelease:
    """An uncommitted release that stages changes on top of the ``base`` release."""

    def __init__(self, base: Release, folder: ManagedFolder):
        self.base = base
        self.tables = dict(base.tables)
        self.marks = dict(base.marks)
        self._folder = folder

    def define(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Define an empty table, replacing any existing table with the same name."""
        schema_json = schema.toNullable().jsonValue()
        self.tables[validate_identifier(name)] = StoredTable(
            schema_json, partition_by, {}
        )

    def put(self, name: str, rows: DataFrame, partition_by: str | None = None) -> None:
        """Create or overwrite a table with ``rows``, keeping its partitioning by default."""
        if partition_by is None and name in self.tables:
            partition_by = self.tables[name].partition_by
        self.define(name, rows.schema, partition_by)
        self.replace_partitions(name, (), rows)

    def replace_partitions(
        self, name: str, partitions: Collection[str], rows: DataFrame
    ) -> None:
        """Drop ``partitions`` from a table and append ``rows``, without rewriting other files."""
        table = self.tables[name]
        folders = {
            key: paths for key, paths in table.folders.items() if key not in partitions
        }
        for partition, folder in self._write(name, table, rows).items():
            folders[partition] = [*folders.get(partition, ()), folder]
        self.tables[name] = replace(table, folders=folders)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to a published table, compacting partitions with too many folders."""
        to_compact = [
            partition
            for partition, folders in self.base.tables[name].folders.items()
            if len(folders) >= MAX_FOLDERS_PER_PARTITION
        ]
        self.replace_partitions(
            name, to_compact, self.base.read(name, to_compact).unionByName(rows)
        )

    def mark(self, feed: str, batch_id: int) -> None:
        """Record ``batch_id`` as the latest batch of ``feed``; fail if it is already published."""
        if self.base.includes(feed, batch_id):
            raise PublishError(
                f"another job has published batch {batch_id} of {feed} meanwhile"
            )
        self.marks[feed] = batch_id

    def _write(self, name: str, table: StoredTable, rows: DataFrame) -> dict[str, str]:
        rows = align_to_schema(rows, name, table.columns)
        path = f"{self._folder.path}/{name}"
        folder = f"{self._folder.name}/{name}"
        if table.partition_by is None:
            zstd_writer(rows).parquet(path)
            return {_NO_PARTITION: folder}
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        rebalanced_df = rows.withColumn(_PARTITION_COLUMN, table.partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        zstd_writer(rebalanced_df).partitionBy(_PARTITION_COLUMN).parquet(path)
        prefix = f"{_PARTITION_COLUMN}="
        partition_folders = [
            child for child in self._folder.names(path) if child.startswith(prefix)
        ]
        return {
            child.removeprefix(prefix): f"{folder}/{child}"
            for child in partition_folders
        }


class FolderSink:
    """A sink that stores tables under ``root``, with concurrent readers and one writer at a time.

    With a ``grain`` such as "month", tables with a ``date`` column are partitioned by it. This adds
    a shuffle on write, but enables partition pruning for readers and backfills.
    """

    def __init__(self, spark: SparkSession, root: str, grain: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._by_date = partition_by_date(grain=grain) if grain else None
        self._last_seen = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> "FolderSink":
        """Create a sink in a scratch folder, for results that only this application reads."""
        return cls(spark, create_scratch_folder(spark))

    def latest(self) -> Release:
        """Return the latest release. Use it to read multiple tables from a consistent snapshot."""
        # Streams publish many releases, so scan forward from the last one seen to avoid a listing.
        version = self._last_seen
        if not self.files.exists(self._release_path(version)):
            version = max(self._release_numbers(), default=0)
        while self.files.exists(self._release_path(version + 1)):
            version += 1
        self._last_seen = version
        return (
            self._release(version)
            if version
            else Release(self.spark, self.root, 0, {}, {})
        )

    def table_names(self) -> set[str]:
        return set(self.latest().tables)

    def read(self, name: str) -> DataFrame:
        return self.latest().read(name)

    def replace_tables(
        self,
        tables: Mapping[str, DataFrame],
        retired: Collection[str] = (),
        marks: Mapping[str, int] | None = None,
    ) -> None:
        def write_table(name: str) -> None:
            has_date_column = ("date", "date") in tables[name].dtypes
            draft.put(name, tables[name], self._by_date if has_date_column else None)

        with self.publish() as draft:
            for name in retired:
                draft.tables.pop(name, None)
            map_concurrently(self.spark, write_table, tables)
            draft.marks.update(marks or {})

    @contextmanager
    def publish(self) -> Iterator[DraftRelease]:
        """Yield a draft and commit it as the latest release if the block succeeds."""
        base = self.latest()
        version = base.number + 1
        folder = self._draft_folder(version)
        draft = DraftRelease(base, folder)
        try:
            yield draft
        except Exception:
            folder.remove()
            raise
        tables = {name: asdict(table) for name, table in draft.tables.items()}
        manifest = json.dumps({"tables": tables, "marks": draft.marks})
        if not self.files.create_text(self._release_path(version), manifest):
            folder.remove()
            raise PublishError(
                f"another job published to {self.root} first; run this one again"
            )

    def unused_paths(self, keep: int = 2) -> list[str]:
        """List the paths that the latest ``keep`` releases do not need.

        A retention job should delete them in the order returned.
        """
        expired_versions = self._release_numbers()[: -max(keep, 1)]
        return [*map(self._release_path, expired_versions), *self.unused_folders(keep)]

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List the data folders not referenced by any of the latest ``keep`` releases."""
        versions = self._release_numbers()
        referenced_folders = {
            folder.split("/")[0]
            for version in versions[-max(keep, 1) :]
            for table in self._release(version).tables.values()
            for folders in table.folders.values()
            for folder in folders
        }
        # A folder with a higher version belongs to a job that may still be writing.
        latest_prefix = _format_release_number(max(versions, default=0))
        return [
            f"{self.root}/data/{name}"
            for name in self.files.names(f"{self.root}/data")
            if name not in referenced_folders and name.split("-")[0] <= latest_prefix
        ]

    def _draft_folder(self, version: int) -> ManagedFolder:
        return ManagedFolder(
            self.spark, f"{self.root}/data", _format_release_number(version)
        )

    def _release_numbers(self) -> list[int]:
        stems = (
            name.removesuffix(".json")
            for name in self.files.names(f"{self.root}/releases")
        )
        return [int(stem) for stem in stems if stem.isdigit()]

    def _release_path(self, version: int) -> str:
        return f"{self.root}/releases/{_format_release_number(version)}.json"

    def _release(self, version: int) -> Release:
        manifest = json.loads(self.files.read_text(self._release_path(version)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Release(self.spark, self.root, version, tables, manifest["marks"])


def _format_release_number(version: int) -> str:
    """Zero-pad a release number so that file names sort in release order."""
    return f"{version:010d}"
