"""Storage footprint reports, measured from a table's data files."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from footfall import schema
from footfall.functions.measures import count_sum
from footfall.sources.table import MONTH_COLUMN, SMALL_FILE_BYTES, Table

TOPIC_REPLICAS = 3

_FIXED_WIDTH_BYTES = 8


def data_file_stats(table: Table) -> DataFrame:
    """Return `event_month`, `path`, `bytes` and `rows` per file of a month-partitioned table. Reads no data columns."""
    file_cols = (
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("bytes"),
    )
    return (
        table.read().groupBy(MONTH_COLUMN, *file_cols).agg(F.count("*").alias("rows"))
    )


def layout_audit(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Return row, file and byte counts per monthly partition, flagging those with multiple small files."""
    partition_stats = (
        data_file_stats(table)
        .groupBy(MONTH_COLUMN)
        .agg(
            F.sum("rows").alias("total_rows"),
            F.count("*").alias("files"),
            F.sum("bytes").alias("stored_bytes"),
            F.count_if(F.col("bytes") < small_file_bytes).alias("small_files"),
        )
    )
    return partition_stats.withColumn("needs_compaction", F.col("small_files") > 1)


def column_footprint(table: Table) -> DataFrame:
    """Return each column's uncompressed and compressed size, compression ratio and share of the table size."""
    raw_size_exprs = [
        count_sum(_uncompressed_size(column)).alias(column.name)
        for column in table.spec.columns
    ]
    raw_sizes = (
        table.read()
        .agg(*raw_size_exprs)
        .unpivot([], table.spec.columns.names, "column_name", "raw_bytes")
    )
    sizes = (
        raw_sizes.unionByName(
            _read_column_chunk_sizes(table.files()), allowMissingColumns=True
        )
        .filter(F.col("column_name").isin(table.spec.columns.names))
        .groupBy("column_name")
        .agg(
            count_sum("raw_bytes").alias("raw_bytes"),
            count_sum("stored_bytes").alias("stored_bytes"),
        )
    )
    return sizes.select(
        "*",
        F.try_divide("raw_bytes", "stored_bytes").alias("compression_ratio"),
        F.try_divide(
            "stored_bytes", F.sum("stored_bytes").over(Window.partitionBy())
        ).alias("stored_share"),
    )


def bytes_per_event(
    messages: DataFrame, table: Table, replicas: int = TOPIC_REPLICAS
) -> DataFrame:
    """Compare the size of an event as JSON in the replicated topic with its size as a table row."""
    payload_sizes = messages.select(F.octet_length("payload").alias("payload_bytes"))
    wire_bytes = count_sum("payload_bytes")
    stored_bytes = count_sum("bytes")
    return payload_sizes.unionByName(
        data_file_stats(table), allowMissingColumns=True
    ).agg(
        F.count("payload_bytes").alias("messages"),
        wire_bytes.alias("wire_bytes"),
        (wire_bytes * replicas).alias("replicated_bytes"),
        F.try_divide(wire_bytes, F.count("payload_bytes")).alias(
            "wire_bytes_per_event"
        ),
        count_sum("rows").alias("stored_rows"),
        stored_bytes.alias("stored_bytes"),
        F.try_divide(stored_bytes, count_sum("rows")).alias("stored_bytes_per_event"),
    )


def _uncompressed_size(column: StructField) -> Column:
    return (
        F.octet_length(column.name)
        if column.dataType == schema.TEXT
        else F.lit(_FIXED_WIDTH_BYTES)
    )


def _read_column_chunk_sizes(files: DataFrame) -> DataFrame:
    """Return the compressed size of each column chunk by reading the Parquet footers on the executors."""

    # Nested and self-contained, so that executors don't need this package installed.
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from urllib.parse import quote

        from pyarrow import fs, parquet

        for batch in batches:
            for uri in batch["path"].to_pylist():
                file_system, path = fs.FileSystem.from_uri(
                    quote(uri.replace("s3a://", "s3://"), safe=":/@=")
                )
                footer = parquet.read_metadata(path, filesystem=file_system)
                for row_group in map(footer.row_group, range(footer.num_row_groups)):
                    chunks = [
                        row_group.column(index)
                        for index in range(row_group.num_columns)
                    ]
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                "column_name": c.path_in_schema,
                                "stored_bytes": c.total_compressed_size,
                            }
                            for c in chunks
                        ]
                    )

    return files.select("path").mapInArrow(
        read_footers, "column_name string, stored_bytes long"
    )
