"""Atomic overwrites of Parquet data.

Spark's overwrite mode deletes the old files before writing the new ones, so a failure in between loses the
table. Here, each write goes to a new folder and is committed only once a small version file references it.
"""

import json
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from duskwatt.sources.folders import Folder

_VERSION_PREFIX = "version-"
_DATA = "data"
_RETAINED_VERSIONS = 2


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema and the relative location of each partition."""

    schema: StructType
    parts: dict[str, str]
    properties: dict[str, int] = field(default_factory=dict)

    @property
    def data_folders(self) -> set[str]:
        return {location.split("/")[0] for location in self.parts.values()}


class VersionedFolder(Folder):
    """Versioned storage for one table, supporting a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._committed: dict[str, Version] = {}

    def new_data_folder(self) -> str:
        return self.new_child(_DATA)

    def current(self) -> Version | None:
        files = self._version_files()
        if not files:
            return None
        metadata = json.loads(self.read_text(files[-1]))
        return Version(
            StructType.fromJson(metadata["schema"]),
            metadata["parts"],
            metadata["properties"],
        )

    def commit(self, version: Version) -> None:
        """Commit a new current version. Each writer retains its last two versions for in-flight readers."""
        numbers = [
            int(name.removeprefix(_VERSION_PREFIX).removesuffix(".json"))
            for name in self._version_files()
        ]
        name = f"{_VERSION_PREFIX}{max(numbers, default=0) + 1:010d}.json"
        metadata = {
            "schema": version.schema.jsonValue(),
            "parts": version.parts,
            "properties": version.properties,
        }
        self.create_text(name, json.dumps(metadata))
        self._committed[name] = version
        if len(self._committed) > _RETAINED_VERSIONS:
            self._expire(min(self._committed))

    def superseded(self) -> list[str]:
        """Return the data paths not referenced by the current version, for a retention job to expire."""
        current = self.current()
        referenced = current.data_folders if current else set()
        return [
            self / name
            for name in self.names()
            if name.startswith(_DATA) and name not in referenced
        ]

    def earlier_versions(self) -> list[str]:
        """Return the paths of previous version files, which can be expired along with their data."""
        return [self / name for name in self._version_files()[:-1]]

    def _version_files(self) -> list[str]:
        return [name for name in self.names() if name.startswith(_VERSION_PREFIX)]

    def _expire(self, version_file: str) -> None:
        """Delete one of this writer's versions, and any of its data this writer owns that no later version uses."""
        expired = self._committed.pop(version_file)
        referenced = set().union(
            *(version.data_folders for version in self._committed.values())
        )
        for name in [
            version_file,
            *((expired.data_folders & self.own_children) - referenced),
        ]:
            self.remove_own_child(name)
