"""A layered warehouse of Parquet tables and views, registered in the session catalog."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from duskwatt.sources.folders import Folder
from duskwatt.sources.partitioned import LISTED, PartitionedTable
from duskwatt.sources.scratch import on_release, scratch_path
from duskwatt.sources.versions import Version, VersionedFolder

RAW = "raw"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"
ARCHIVE = "archive"
LIVE = "live"
QUARANTINE = "quarantine"

_UNPARTITIONED_PART = "all"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


class Table:
    """A catalog table that is always overwritten in full, atomically.

    New data is staged alongside the current data as a `Draft`, then the catalog location is switched to it.
    The version is also recorded in the table folder, so a session with an empty catalog can recover the table.
    """

    def __init__(self, spark: SparkSession, database: str, name: str, path: str):
        self.spark = spark
        self.name = f"`{database}`.`{name}`"
        self.folder = VersionedFolder(spark, path)
        self._in_catalog = spark.catalog.tableExists(self.name)
        registered_dir = self._place_in_catalog() if self._in_catalog else None
        version = self.folder.current()
        if version and version.parts[_UNPARTITIONED_PART] != registered_dir:
            self._point_catalog_at(version.parts[_UNPARTITIONED_PART], version.schema)

    @property
    def exists(self) -> bool:
        return self._in_catalog

    @property
    def schema(self) -> StructType:
        return self.read().schema

    @property
    def properties(self) -> dict[str, int]:
        """The properties recorded when the current version was published."""
        return self.folder.current().properties

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def ensure(self, schema: StructType) -> "Table":
        """Create an empty table if it does not exist. An existing table keeps its schema and data."""
        if not self.exists:
            self.clear(schema)
        return self

    def clear(self, schema: StructType) -> None:
        """Create or replace the table with the given schema and no rows."""
        data_dir = self.folder.new_data_folder()
        self.folder.make(data_dir)
        self.adopt(data_dir, schema)

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a nullable column if it does not exist. No files are rewritten; the column is null for existing rows."""
        if name not in self.schema.names:
            column_ddl = _schema_to_ddl(StructType([StructField(name, data_type)]))
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({column_ddl})")
            self.folder.commit(replace(self.folder.current(), schema=self.schema))

    def fit(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema, filling missing columns with null and raising on unknown columns."""
        schema = self.schema
        unknown = [name for name in df.columns if name not in schema.names]
        if unknown:
            raise ValueError(
                f"{self.name} has no column {', '.join(unknown)}; add it before loading"
            )
        missing = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name not in df.columns
        }
        return df.withColumns(missing).to(schema)

    def draft(self, df: DataFrame) -> "Draft":
        """Stage `df` as a draft that can be validated before it is published."""
        data_dir = self.folder.new_data_folder()
        obs = Observation()
        try:
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(
                self.folder / data_dir
            )
        except Exception:
            self.folder.remove_own_child(data_dir)
            raise
        return Draft(self, data_dir, df.schema, obs.get["rows"])

    def replace_rows(self, df: DataFrame) -> int:
        """Overwrite the data, keeping the table schema. Returns the number of rows written."""
        return self.recreate(self.fit(df))

    def recreate(self, df: DataFrame, **properties: int) -> int:
        """Overwrite both the data and the schema. Returns the number of rows written."""
        draft = self.draft(df)
        draft.publish(**properties)
        return draft.row_count

    def adopt(self, place: str, schema: StructType, **properties: int) -> None:
        """Commit the fully written subfolder `place` as the current version and update the catalog."""
        self.folder.commit(Version(schema, {_UNPARTITIONED_PART: place}, properties))
        self._point_catalog_at(place, schema)

    def _point_catalog_at(self, place: str, schema: StructType) -> None:
        location = sql_literal(self.folder / place)
        columns_ddl = _schema_to_ddl(schema)
        if self._in_catalog and _schema_to_ddl(self.schema) == columns_ddl:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")
            return
        if self._in_catalog:
            # The table is external, so dropping it removes only the metadata, not the files.
            self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet LOCATION {location}"
        )
        self._in_catalog = True

    def _place_in_catalog(self) -> str:
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        parent_path, _, data_dir = self.folder.qualified(
            details.get("Location", "/")
        ).rpartition("/")
        if parent_path != self.folder.path:
            raise ValueError(
                f"{self.name} belongs to something else; give this warehouse a prefix of its own"
            )
        return data_dir


@dataclass
class Draft:
    """Staged data that is not visible to readers of the table until it is published."""

    table: Table
    place: str
    schema: StructType
    row_count: int
    published: bool = False

    def read(self) -> DataFrame:
        return self.table.spark.read.schema(self.schema).parquet(
            self.table.folder / self.place
        )

    def publish(self, **properties: int) -> None:
        # Set the flag first so that files which may already be committed are never discarded.
        self.published = True
        self.table.adopt(self.place, self.schema, **properties)

    def discard(self) -> None:
        if not self.published:
            self.table.folder.remove_own_child(self.place)


def recreate_by_value(
    df: DataFrame, partition_col: str, targets: Mapping[str, tuple[Table, StructType]]
) -> None:
    """Recreate several tables in a single pass over `df`.

    `targets` maps each value of `partition_col` to the target table and schema for those rows.
    """
    first_table = next(iter(targets.values()))[0]
    staging_dir = first_table.folder.new_child("split")
    try:
        df.write.partitionBy(partition_col).parquet(first_table.folder / staging_dir)
        for value, (table, schema) in targets.items():
            partition_dir, data_dir = (
                f"{staging_dir}/{partition_col}={value}",
                table.folder.new_data_folder(),
            )
            first_table.folder.make(partition_dir)
            first_table.folder.move(partition_dir, table.folder / data_dir)
            table.adopt(data_dir, schema)
    finally:
        first_table.folder.remove_own_child(staging_dir)


@contextmanager
def drafting() -> Iterator[Callable[[Table, DataFrame], Draft]]:
    """Yield a function that stages a draft for a table. Unpublished drafts are discarded on exit."""
    drafts: list[Draft] = []

    def write_draft(table: Table, df: DataFrame) -> Draft:
        drafts.append(draft := table.draft(df))
        return draft

    try:
        yield write_draft
    finally:
        for draft in drafts:
            draft.discard()


class Warehouse:
    """Tables under one root folder. Each layer is a catalog schema named `<prefix><layer>`."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.prefix = prefix
        self._databases: set[str] = set()
        self._tables: dict[tuple[str, str], Table] = {}
        self._session_views: set[tuple[str, str]] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, uniquely prefixed scratch warehouse. `release_scratch` also drops its catalog entries."""
        warehouse = cls(
            spark, scratch_path(spark, "warehouse"), f"w{uuid4().hex[:12]}_"
        )
        on_release(spark, warehouse._leave_catalog)
        return warehouse

    def path(self, layer: str | None, name: str) -> str:
        return f"{self.root}/{self._layer(layer)}/{name}"

    def table(self, layer: str | None, name: str) -> Table:
        """Return a handle to a table, which need not exist yet. Uses the `default` layer if none is given."""
        layer = self._layer(layer)
        if (layer, name) not in self._tables:
            self._tables[layer, name] = Table(
                self.spark, self._database(layer), name, self.path(layer, name)
            )
        return self._tables[layer, name]

    def open_tables(self) -> None:
        """Register all stored tables so a new session can query them. Unlisted tables get temporary views."""
        for layer, name, folder in self._stored():
            version = folder.current()
            if _UNPARTITIONED_PART in version.parts:
                self.table(layer, name)
            elif version.properties.get(LISTED):
                self.list_parts(layer, name, version)
            else:
                self.publish_session_view(
                    layer,
                    name,
                    PartitionedTable(self.spark, folder.path, version.schema).read(),
                )

    def superseded(self) -> list[str]:
        """Return the paths of unreferenced data and old version files. This includes the drafts of running jobs."""
        return [
            path
            for _, _, folder in self._stored()
            for path in folder.superseded() + folder.earlier_versions()
        ]

    def publish_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a catalog view, which is visible to all sessions and reflects reloads of its tables."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{self._database(layer)}`.`{name}` AS {query}"
        )

    def list_parts(self, layer: str, name: str, version: Version) -> None:
        """Register a catalog view over one version of a partitioned table."""
        fields = version.schema[: version.properties[LISTED]]
        if version.parts:
            path_glob = (
                f"{self.path(layer, name)}/{{{','.join(version.parts.values())}}}"
            )
            query = f"SELECT {', '.join(f'`{field.name}`' for field in fields)} FROM parquet.`{path_glob}`"
        else:
            query = f"SELECT inline(CAST(array() AS array<struct<{_schema_to_ddl(fields)}>>))"
        self.publish_view(layer, name, query)

    def publish_session_view(self, layer: str, name: str, df: DataFrame) -> None:
        """Register `df` as the temporary view `<prefix><layer>_<name>`, pinned to the current table versions."""
        self._session_views.add((layer, name))
        df.createOrReplaceTempView(self.sql_name(layer, name))

    def sql_name(self, layer: str, name: str) -> str:
        """Return the quoted SQL identifier of a table or view."""
        separator = "_" if (layer, name) in self._session_views else "`.`"
        return f"`{self.prefix}{layer}{separator}{name}`"

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.sql_name(layer, name))

    def _leave_catalog(self) -> None:
        for layer, name in self._session_views:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name(layer, name)}")
        for database in self._databases:
            self.spark.sql(f"DROP SCHEMA IF EXISTS `{database}` CASCADE")

    def _stored(self) -> Iterator[tuple[str, str, VersionedFolder]]:
        root = Folder(self.spark, self.root)
        for layer in root.names():
            for name in root.names(layer):
                if (
                    folder := VersionedFolder(self.spark, self.path(layer, name))
                ).current():
                    yield layer, name, folder

    def _database(self, layer: str) -> str:
        database = self.prefix + layer
        if database not in self._databases:
            location = sql_literal(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{database}` LOCATION {location}"
            )
            self._databases.add(database)
        return database

    @staticmethod
    def _layer(layer: str | None) -> str:
        return (layer or "").strip() or "default"
