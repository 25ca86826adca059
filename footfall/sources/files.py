"""Directory listings and small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Directory:
    """A directory that may not exist yet. This class never overwrites or deletes existing entries."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        self._file_system = self._entry("").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._entry("")).toString()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of entries visible to Spark, or an empty list if the directory does not exist."""
        if not self.has(""):
            return []
        try:
            names = [
                status.getPath().getName()
                for status in self._file_system.listStatus(self._entry(""))
            ]
        except Py4JJavaError:
            # The run that created the directory may have deleted it since the existence check.
            if self.has(""):
                raise
            return []
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def total_bytes(self) -> int:
        return self._file_system.getContentSummary(self._entry("")).getLength()

    def file_sizes(self, subdir: str) -> dict[str, int]:
        statuses = self._file_system.listStatus(self._entry(subdir))
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def create(self) -> Directory:
        """Create the directory if it does not exist, leaving any contents unchanged."""
        self._file_system.mkdirs(self._entry(""))
        return self

    def read_json(self, name: str) -> Any:
        with closing(self._file_system.open(self._entry(name))) as stream:
            return json.loads(stream.readAllBytes())

    def create_json(self, name: str, content: Any) -> bool:
        return self.create_file(name, json.dumps(content).encode())

    def create_file(self, name: str, content: bytes) -> bool:
        """Atomically create a small file. Return False without changing anything if `name` already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(content)
        if not self.has(name) and self._file_system.rename(
            temp_path, self._entry(name)
        ):
            return True
        self._file_system.delete(temp_path, False)
        if not self.has(name):
            raise OSError(f"Could not create {self.path}/{name}.")
        return False

    def remember(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return the JSON value stored as `name`, calling `compute_value` to create it only if it is missing."""
        if not self.has(name):
            self.create_json(name, compute_value())
        return self.read_json(name)

    def new_folder(self, prefix: str) -> ManagedDirectory:
        """Create an empty subdirectory with a unique name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._entry(name))
        return ManagedDirectory(self._spark, f"{self.path}/{name}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class ManagedDirectory(Directory):
    """A directory created by `Directory.new_folder` in the current run. The library deletes only these."""

    def remove(self, name: str = "") -> None:
        """Recursively delete the entry `name`, or the whole directory if no name is given."""
        self._file_system.delete(self._entry(name), True)

    def hand_over(self, name: str, target_dir: ManagedDirectory) -> None:
        """Move a file to the same relative path in another managed directory."""
        target_path = target_dir._entry(name)
        self._file_system.mkdirs(target_path.getParent())
        if not self._file_system.rename(self._entry(name), target_path):
            raise OSError(f"Could not move {self.path}/{name}.")

    def remove_at_exit(self) -> ManagedDirectory:
        self._file_system.deleteOnExit(self._entry(""))
        return self

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._file_system.setTimes(self._entry(name), epoch_millis, -1)
