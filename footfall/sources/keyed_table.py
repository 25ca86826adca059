"""Tables that streaming jobs upsert into by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import schema
from footfall.operators.skew import broadcast_if_small
from footfall.sources.table import (
    PART_COLUMN,
    READER_GRACE_PERIOD,
    BatchId,
    TableSpec,
    get_write_id,
)
from footfall.sources.warehouse import Warehouse

TOMBSTONE_COLUMN = "is_deleted"
_VERSION_COLUMN = "row_version"


class KeyedTable:
    """A merge-on-read table with one current row per key, created if it does not exist.

    An upsert appends only the changed rows, and reads take the latest version of each key. `parts` partitions the
    table by an expression on the key (see `TableSpec`), so a lookup scans only the partitions containing its keys.
    A partition is compacted after `fold_after` upserts, which also bounds the number of row versions per key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: StructType,
        key: Sequence[str],
        parts: str | None = None,
        fold_after: int = 32,
    ):
        self._key = key
        self._names = columns.names
        self._fold_after = fold_after
        storage_schema = schema.concat_schemas(
            columns,
            schema.required_fields(
                **{_VERSION_COLUMN: schema.LONG, TOMBSTONE_COLUMN: schema.BOOLEAN}
            ),
        )
        self._table = warehouse.table(
            name,
            TableSpec(
                storage_schema, parts=parts, defaults={TOMBSTONE_COLUMN: "false"}
            ),
        ).create()

    def holds(self, batch: BatchId) -> bool:
        return self._table.holds(batch)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._current(self._table.read())

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match `keys`.

        `keys` should be cached and must include at least the key columns that determine the partition.
        """
        candidates = self._table.read_parts_of(keys)
        return self._current(
            candidates.join(broadcast_if_small(keys), keys.columns, "left_semi")
        )

    def last_upsert(self) -> DataFrame:
        """Return the rows written by the most recent upsert."""
        manifest = self._table.manifest()
        latest_folders = [
            folder
            for folder in manifest.folders
            if get_write_id(folder) == get_write_id(manifest.folders[-1])
        ]
        return (
            self._table.read(latest_folders)
            .filter(F.col(_VERSION_COLUMN) == manifest.version - 1)
            .select(self._names)
        )

    def upsert(self, changes: DataFrame, batch: BatchId) -> None:
        """Upsert `changes`, which must have one row per key. Idempotent per batch.

        A row whose optional `is_deleted` column is true deletes its key.
        """
        if self.holds(batch):
            return
        self._fold()
        self._table.append(
            changes.withColumn(_VERSION_COLUMN, F.lit(self._table.manifest().version)),
            batch,
        )
        self._table.sweep(READER_GRACE_PERIOD)

    def _fold(self) -> None:
        """Compact the newer folders of each partition that has at least `fold_after` folders.

        The oldest folders, up to half of `fold_after`, are skipped while each is larger than all newer ones combined.
        """
        eligible_partitions = {
            partition: folders
            for partition, folders in self._table.partitions().items()
            if len(folders) >= self._fold_after
        }
        if not eligible_partitions:
            return
        sizes = self._table.folder_sizes(
            [folder for folders in eligible_partitions.values() for folder in folders]
        )
        folders_to_compact = []
        fully_compacted_partitions = []
        for partition, folders in eligible_partitions.items():
            folder_bytes = [sizes[folder].bytes for folder in folders]
            skip_count = 0
            while skip_count < self._fold_after // 2 and folder_bytes[skip_count] > sum(
                folder_bytes[skip_count + 1 :]
            ):
                skip_count += 1
            folders_to_compact += folders[skip_count:]
            fully_compacted_partitions += [] if skip_count else [partition]
        # A tombstone must be retained while an older, uncompacted folder may still contain its key.
        is_fully_compacted = (
            F.col(PART_COLUMN).isin(fully_compacted_partitions)
            if self._table.spec.parts
            else F.lit(bool(fully_compacted_partitions))
        )
        compacted_df = self._newest(self._table.read(folders_to_compact)).filter(
            ~(F.col(TOMBSTONE_COLUMN) & is_fully_compacted)
        )
        self._table.publish(
            add=self._table.stage(compacted_df), retire=folders_to_compact
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return self._newest(df).filter(~F.col(TOMBSTONE_COLUMN)).select(self._names)

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(F.desc(_VERSION_COLUMN))
        )
        return df.withColumn("_age", version_rank).filter(F.col("_age") == 1)
