"""Register stored tables in the Spark catalog, for SQL and BI tools that don't use this library."""

from pyspark.sql import SparkSession

from footfall.errors import TableError
from footfall.sources.files import Directory
from footfall.sources.table import Table


def register_table(table: Table, name: str) -> None:
    """Create the external table `name` if it does not exist, and sync its partitions with the manifest.

    The catalog table is intended for reads only and reflects the table's state at the time of this call.
    """
    spark, defaults = table.spark, table.spec.defaults
    column_defs = [
        f"{column.name} {column.dataType.simpleString()} DEFAULT {defaults.get(column.name, 'NULL')}"
        for column in table.spec.columns
    ]
    partition_defs = [
        f"{column.name} {column.dataType.simpleString()}"
        for column in table.spec.folder_columns
    ]
    location = Directory(spark, table.path).uri.replace("'", r"\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(column_defs)}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_defs)}) LOCATION '{location}'"
    )
    _require_external(spark, name)

    published = set(table.manifest().folders)
    registered = {
        folder for (folder,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    if registered - published:
        spark.sql(
            f"ALTER TABLE {name} DROP {', '.join(map(_partition_clause, registered - published))}"
        )
    if published - registered:
        spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(_partition_clause, published - registered))}"
        )


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry if it exists. The underlying data is not affected."""
    if spark.catalog.tableExists(name):
        _require_external(spark, name)
        spark.sql(f"DROP TABLE {name}")


def _require_external(spark: SparkSession, name: str) -> None:
    # Dropping a managed table or its partitions would delete files that this library does not own.
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise TableError(f"{name} is not an external table.")


def _partition_clause(folder: str) -> str:
    assignments = (
        "{} = '{}'".format(*segment.split("=")) for segment in folder.split("/")
    )
    return f"PARTITION ({', '.join(assignments)})"
