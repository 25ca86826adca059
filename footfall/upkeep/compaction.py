"""Compaction of the small files created by frequent inserts."""

import math
from collections.abc import Collection
from datetime import timedelta
from functools import partial

from pyspark.sql import functions as F

from footfall.parallel import run_concurrently
from footfall.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    grace: timedelta = timedelta(0),
    only: Collection[str] | None = None,
) -> None:
    """Rewrite the small files in each month partition as fewer, sorted files, without changing any rows.

    If `only` is given, compact just those folders. Large files keep their paths, so the cost of a run is roughly
    proportional to the data written in small files since the previous run. Concurrent appends are preserved.
    See `Table.sweep` for `grace`.
    """
    folder_sizes = table.folder_sizes(
        table.manifest().folders if only is None else only
    )
    compaction_groups = []
    for folders in table.partitions().values():
        candidates = [
            folder_sizes[folder]
            for folder in folders
            if folder in folder_sizes and not folder_sizes[folder].large
        ]
        if (file_count := sum(candidate.files for candidate in candidates)) > 1:
            target_file_count = math.ceil(
                sum(candidate.bytes for candidate in candidates) / target_bytes
            )
            compaction_groups.append(
                (
                    [candidate.folder for candidate in candidates],
                    min(target_file_count, file_count - 1),
                )
            )

    staged_groups = run_concurrently(
        [partial(_stage_compacted_files, table, *group) for group in compaction_groups]
    )
    for (old_folders, _), new_folders in zip(compaction_groups, staged_groups):
        table.publish(add=new_folders, retire=old_folders)
    table.sweep(grace)


def _stage_compacted_files(
    table: Table, folders: list[str], file_count: int
) -> list[str]:
    source_df = table.read(folders, stamped=True)
    # Range partitioning gives each file its own range of the sort key. The row index in the source file is a
    # tiebreaker that splits long runs of equal keys.
    indexed_df = source_df.withColumn("_place", F.col("_metadata.row_index"))
    staged_folders = table.stage(
        indexed_df.repartitionByRange(file_count, *table.spec.sort_by, "_place")
    )
    table.audit(staged_folders, source_df, F.count("*"))
    return staged_folders
