"""Parquet tables updated with the write-audit-publish pattern.

Spark writes each load to its own folder, and a small manifest lists the published folders:

    <table>/load=<id>/event_month=202405/part-*.parquet
    <table>/_manifests/0000000007.json

A change is committed atomically by writing the next manifest. A job that stops before then leaves the table
unchanged, so readers never see a partial load, a month missing during its rewrite, or a mix of old and new files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footfall import schema
from footfall.errors import TableError, ReconciliationError
from footfall.functions.times import utc_now, timestamp_literal, month_key, now
from footfall.operators.skew import collect_bounded
from footfall.session import configure
from footfall.sources.files import Directory, ManagedDirectory

MONTH_COLUMN = "event_month"
PART_COLUMN = "part"
_LOAD_COLUMN = "load"

SMALL_FILE_BYTES = 32 * 1024 * 1024

# Enough for one partition per day over the full timestamp range.
_MAX_PARTS = 4_000_000

# How long a streaming job retains replaced files, since in-flight queries may still be reading them.
READER_GRACE_PERIOD = timedelta(minutes=30)

# Light compression and no dictionary encoding for high-cardinality columns: faster writes for about 2% more space.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary#event_id": "false",
    "parquet.enable.dictionary#event_time": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class BatchId(NamedTuple):
    """Identifies a batch by writer and sequence number, so that a table commits it only once."""

    writer: str
    number: int


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    `month_from` partitions the table by the month of that column; `parts` partitions it by an integer SQL
    expression, such as one from `day_partition_expr`. `defaults` maps columns to SQL literals. `stamp` names an
    extra, hidden column for each row's insert timestamp. `notes` is metadata stored when the table is created.
    """

    columns: StructType
    month_from: str | None = None
    parts: str | None = None
    sort_by: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    stamp: str | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def partition_by(self) -> list[str]:
        return (
            [MONTH_COLUMN] if self.month_from else [PART_COLUMN] if self.parts else []
        )

    @property
    def folder_columns(self) -> StructType:
        """The load and partition columns, which are encoded in folder names."""
        return schema.required_fields(
            **{_LOAD_COLUMN: schema.TEXT},
            **dict.fromkeys(self.partition_by, schema.INTEGER),
        )

    @property
    def stamped_columns(self) -> StructType:
        return schema.concat_schemas(
            self.columns, [StructField(self.stamp, schema.TIME)] if self.stamp else []
        )


def day_partition_expr(time_column: str) -> str:
    """Return a `TableSpec.parts` expression that partitions a timestamp or date column by day."""
    return f"unix_date(date({time_column}))"


@dataclass(frozen=True)
class Manifest:
    """One version of a table: its folders, the last committed batch number per writer, and creation metadata."""

    version: int = 0
    exists: bool = False
    folders: Sequence[str] = ()
    batches: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class Table:
    """A manifest-based Parquet table stored at `path`."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = configure(spark)
        self.spec = spec
        self._root = Directory(spark, path)
        self._manifests = Directory(spark, f"{self.path}/_manifests")
        self._latest = Manifest()
        self._own_loads: dict[str, ManagedDirectory] = {}
        self._own_retired: dict[str, datetime] = {}

    @property
    def path(self) -> str:
        return self._root.path

    def exists(self) -> bool:
        return self._refresh().exists

    def create(self, batches: Sequence[BatchId] = (), **notes: Any) -> Table:
        """Create the table with `batches` marked as committed. Does nothing if it already exists."""
        latest = self._refresh()
        if not latest.exists:
            notes = {"created_at": utc_now().isoformat(), **self.spec.notes, **notes}
            self._commit(
                Manifest(
                    latest.version + 1, exists=True, batches=dict(batches), notes=notes
                )
            )
        return self

    def drop(self) -> None:
        """Drop the table if it exists. Recreating it gives an empty table."""
        while (latest := self._refresh()).exists:
            self._commit(Manifest(latest.version + 1))
        self.sweep()

    def manifest(self) -> Manifest:
        if not self.exists():
            raise TableError(f"There is no table at {self.path}.")
        return self._latest

    def created_at(self) -> datetime | None:
        iso_timestamp = self.manifest().notes.get("created_at")
        return iso_timestamp and datetime.fromisoformat(iso_timestamp)

    def holds(self, batch_id: BatchId) -> bool:
        return self.manifest().batches.get(batch_id.writer, -1) >= batch_id.number

    def partitions(self) -> dict[int | None, list[str]]:
        """Return the published folders by partition value. An unpartitioned table has them all under None."""
        folders_by_partition = defaultdict(list)
        for folder in self.manifest().folders:
            folders_by_partition[
                int(folder.rpartition("=")[2]) if self.spec.partition_by else None
            ].append(folder)
        return dict(folders_by_partition)

    def files(self, folders: Collection[str] | None = None) -> DataFrame:
        """List the `folder`, `path` and `bytes` of all data files, or those in `folders`, without reading them."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("basePath", self.path)
            .load(self._paths(folders))
        )
        folder = F.regexp_extract("path", f".*/({_LOAD_COLUMN}=.*)/", 1).alias("folder")
        return files_df.select(folder, "path", F.col("length").alias("bytes"))

    def folder_sizes(self, folders: Collection[str]) -> dict[str, Row]:
        """Return each folder's file count (`files`), total size (`bytes`) and large file count (`large`)."""
        sizes_df = (
            self.files(folders)
            .groupBy("folder")
            .agg(
                F.count("*").alias("files"),
                F.sum("bytes").alias("bytes"),
                F.count_if(F.col("bytes") >= SMALL_FILE_BYTES).alias("large"),
            )
        )
        return {row.folder: row for row in sizes_df.collect()}

    def own_folders(self) -> list[str]:
        """Return the published folders written by this instance."""
        return [
            folder
            for folder in self.manifest().folders
            if folder.partition("/")[0] in self._own_loads
        ]

    def read(
        self, folders: Collection[str] | None = None, stamped: bool = False
    ) -> DataFrame:
        """Read the published rows, or those in `folders`. Partitioned tables include `event_month` or `part`."""
        data_schema = self.spec.stamped_columns if stamped else self.spec.columns
        reader = self.spark.read.schema(
            schema.concat_schemas(data_schema, self.spec.folder_columns)
        )
        return (
            reader.option("basePath", self.path)
            .parquet(*self._paths(folders))
            .drop(_LOAD_COLUMN)
        )

    def read_parts_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that `df`, which should be cached, maps to. Without `parts`, read everything."""
        if not self.spec.parts:
            return self.read()
        affected_parts = collect_bounded(
            df.selectExpr(self.spec.parts).distinct(), _MAX_PARTS, "parts"
        )
        partitions = self.partitions()
        return self.read(
            [
                folder
                for (part,) in affected_parts
                for folder in partitions.get(part, [])
            ]
        ).drop(PART_COLUMN)

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> list[str]:
        """Append rows with the current insert timestamp and return their folders. Skips already committed batches."""
        if batch_id and self.holds(batch_id):
            return []
        folders = self.stage(df.drop(self.spec.stamp) if self.spec.stamp else df)
        self.publish(add=folders, batches=[batch_id] if batch_id else [])
        return folders

    def replace(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        if not (batch_id and self.holds(batch_id)):
            previous_folders = self.manifest().folders
            self.publish(
                add=self.stage(df),
                retire=previous_folders,
                batches=[batch_id] if batch_id else [],
            )

    def stage(self, df: DataFrame) -> list[str]:
        """Write rows to unpublished folders and return those folders. Existing insert timestamps are preserved.

        Rows are sorted within each task. Only tables with `parts` are shuffled, to limit the files per partition.
        """
        spec = self.spec
        fill_values = dict.fromkeys(spec.defaults, F.lit(None))
        if spec.stamp:
            fill_values[spec.stamp] = timestamp_literal(utc_now())
        missing_columns = {
            name: value for name, value in fill_values.items() if name not in df.columns
        }
        df = df.withColumns(missing_columns).selectExpr(
            *map(self._conformed, spec.stamped_columns)
        )
        if spec.month_from:
            df = df.withColumn(MONTH_COLUMN, month_key(spec.month_from))
        elif spec.parts:
            df = df.withColumn(PART_COLUMN, F.expr(spec.parts).cast("int")).hint(
                "rebalance", PART_COLUMN
            )
        if spec.sort_by:
            df = df.sortWithinPartitions(*spec.partition_by, *spec.sort_by)
        load_dir = self._new_load()
        df.write.options(**_PARQUET_OPTIONS).parquet(
            load_dir.path, mode="append", partitionBy=spec.partition_by
        )
        subfolders = load_dir.names() if spec.partition_by else [""]
        folders = [
            f"{load_dir.name}/{subfolder}" for subfolder in subfolders
        ] + self._set_small_apart(load_dir, subfolders)
        return [folder.rstrip("/") for folder in folders]

    def audit(
        self,
        staged_folders: Collection[str],
        expected_df: DataFrame,
        *aggregates: Column,
    ) -> None:
        """Raise `ReconciliationError` if `aggregates` differ between the staged data and `expected_df`."""
        actual, expected = (
            self.read(staged_folders)
            .agg(*aggregates)
            .union(expected_df.agg(*aggregates))
            .collect()
        )
        if actual != expected:
            raise ReconciliationError(
                f"{self.path} is unchanged: the new files have {actual} instead of {expected}."
            )

    def publish(
        self,
        add: Sequence[str] = (),
        retire: Collection[str] = (),
        batches: Sequence[BatchId] = (),
    ) -> None:
        """Atomically add and retire folders, retrying on top of concurrent appends by other writers."""
        retire = set(retire)
        while True:
            latest = self.manifest()
            if not retire.issubset(latest.folders):
                raise TableError(
                    f"Another job has already replaced some of these files of {self.path}."
                )
            folders = [
                *(folder for folder in latest.folders if folder not in retire),
                *add,
            ]
            committed_batches = {**latest.batches, **dict(batches)}
            if self._commit(
                replace(
                    latest,
                    version=latest.version + 1,
                    folders=folders,
                    batches=committed_batches,
                )
            ):
                return

    def sweep(self, grace_period: timedelta = timedelta(0)) -> None:
        """Delete the folders that this instance wrote and then retired at least `grace_period` ago."""
        for folder in [
            folder
            for folder, retired_at in self._own_retired.items()
            if retired_at + grace_period <= now()
        ]:
            del self._own_retired[folder]
            load_name, _, subfolder = folder.partition("/")
            load_dir = self._own_loads[load_name]
            load_dir.remove(subfolder)
            if not load_dir.names():
                self._own_loads.pop(load_name).remove()

    def unreferenced_paths(self) -> list[str]:
        """Return the folders that the manifest does not reference: retired, orphaned or still being written."""
        if not self._refresh().version:
            return []
        published = set(self._latest.folders)
        referenced_loads = {folder.partition("/")[0] for folder in published}
        unreferenced = []
        for load_name in self._root.names():
            if (
                load_name.startswith(f"{_LOAD_COLUMN}=")
                and load_name not in referenced_loads
            ):
                unreferenced.append(load_name)
            elif load_name in referenced_loads - published:
                folders = (
                    f"{load_name}/{name}"
                    for name in Directory(
                        self.spark, f"{self.path}/{load_name}"
                    ).names()
                )
                unreferenced += [
                    folder for folder in folders if folder not in published
                ]
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def _paths(self, folders: Collection[str] | None) -> list[str]:
        return [
            f"{self.path}/{folder}"
            for folder in (self.manifest().folders if folders is None else folders)
        ]

    def _new_load(self, prefix: str = f"{_LOAD_COLUMN}=") -> ManagedDirectory:
        load_dir = self._root.new_folder(prefix)
        self._own_loads[load_dir.name] = load_dir
        return load_dir

    def _set_small_apart(
        self, load_dir: ManagedDirectory, subfolders: list[str]
    ) -> list[str]:
        """Move small files out of folders that also contain large ones, so they can be compacted separately."""
        if load_dir.total_bytes() <= SMALL_FILE_BYTES:
            return []
        small_files_dir, folders = None, []
        for subfolder in subfolders:
            sizes = load_dir.file_sizes(subfolder)
            small_files = [
                name for name, size in sizes.items() if size < SMALL_FILE_BYTES
            ]
            if 0 < len(small_files) < len(sizes):
                small_files_dir = small_files_dir or self._new_load(f"{load_dir.name}-")
                for name in small_files:
                    load_dir.hand_over(f"{subfolder}/{name}", small_files_dir)
                folders.append(f"{small_files_dir.name}/{subfolder}")
        return folders

    def _conformed(self, column: StructField) -> str:
        """Return SQL that casts a column to its declared type. Nulls in a required column get its default or raise."""
        value_sql = quoted_name = f"`{column.name}`"
        if not column.nullable:
            fallback = self.spec.defaults.get(
                column.name, f"raise_error('{column.name} must not be null')"
            )
            value_sql = f"coalesce({quoted_name}, {fallback})"
        return f"CAST({value_sql} AS {column.dataType.simpleString()}) AS {quoted_name}"

    def _refresh(self) -> Manifest:
        # Versions are contiguous, so an exponential search finds the latest without listing the whole history.
        version, stride = self._latest.version, 1
        while stride:
            if self._manifests.has(_manifest_filename(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > self._latest.version:
            self._latest = Manifest(
                **self._manifests.read_json(_manifest_filename(version))
            )
        return self._latest

    def _commit(self, manifest: Manifest) -> bool:
        if not self._manifests.create_json(
            _manifest_filename(manifest.version), asdict(manifest)
        ):
            return False
        retired = set(self._latest.folders) - set(manifest.folders)
        self._own_retired |= {
            folder: now()
            for folder in retired
            if folder.partition("/")[0] in self._own_loads
        }
        self._latest = manifest
        return True


def get_write_id(folder: str) -> str:
    """Return the prefix shared by all folders from the same write."""
    return folder.partition("/")[0].partition("-")[0]


def _manifest_filename(version: int) -> str:
    return f"{version:010d}.json"
