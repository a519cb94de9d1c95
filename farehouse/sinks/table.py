"""Versioned tables backed by immutable Parquet directories.

Each write goes to a hidden staging directory and is committed by a single rename to ``write=<number>-<id>``.
Committed files are never moved or deleted, so an interrupted write needs no recovery and in-progress reads are
unaffected. Readers that query by name switch versions through the catalog; each write also saves the table
definition for sessions without a metastore. Only one application may write to a table at a time.
"""

import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StringType, StructField, StructType

from farehouse.session import configure, create_small_df
from farehouse.sinks.catalog import create_database, register_parts
from farehouse.sinks.layout import WRITE_COLUMN, Layout, Part, Partition
from farehouse.sources.files import HadoopFileSystem, escape_glob, get_parent_path
from farehouse.sources.streams import stream_files

log = logging.getLogger(__name__)

DEFINITION_FILE = "_definition.json"

# Callback that receives the staged rows and raises to prevent them from being published.
Audit = Callable[[DataFrame], None]

_ADOPTED_WRITE = "00000000-adopted"
_publish_lock = threading.Lock()


class Definition(NamedTuple):
    """Snapshot metadata for one table ``version``: its layout, parts and the ``properties`` set by that write."""

    version: str
    layout: Layout
    parts: tuple[Part, ...]
    properties: Mapping[str, str]

    def to_json(self) -> str:
        layout = {
            "schema": self.layout.schema.jsonValue(),
            "partition_by": self.layout.partition_by,
        }
        return json.dumps(
            layout
            | {
                "version": self.version,
                "parts": self.parts,
                "properties": self.properties,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Definition":
        data = json.loads(text)
        layout = Layout(
            StructType.fromJson(data["schema"]), tuple(data["partition_by"])
        )
        return cls(
            data["version"],
            layout,
            tuple(Part(*part) for part in data["parts"]),
            data["properties"],
        )


class Table:
    """A table at ``location``, with an optional ``name`` in the catalog.

    All write methods accept the following options. ``write_id`` makes the write idempotent across retries and
    replays. ``audit`` validates the staged files before they are visible to readers. ``properties`` is string
    metadata committed with the rows and replaced by the next write; jobs use it to track what they have processed.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = configure(spark)
        self.name = name
        self._files = HadoopFileSystem(spark, str(location))
        self.location = self._files.qualified(str(location))

    def unnamed(self) -> "Table":
        """Return this table without its catalog name, to defer registration until after a series of writes."""
        return Table(self.spark, self.location)

    def side_table(self, purpose: str) -> "Table":
        """Return an auxiliary metadata table stored in this table's directory and hidden from readers."""
        return Table(self.spark, f"{self.location}/_{purpose}")

    def definition(self, version: str | None = None) -> Definition | None:
        """Return the definition at ``version`` (default: latest), or None if it does not exist.

        For externally written directories, the definition is inferred from the files.
        """
        version = version or self.version()
        if version is None:
            return self._definition_of_files()
        path = f"{self.location}/{Part(version).path}/{DEFINITION_FILE}"
        return (
            Definition.from_json(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def version(self) -> str | None:
        """Return the name of the latest write."""
        return max(self._writes(), default=None)

    def exists(self) -> bool:
        return bool(self._files.children(self.location))

    def layout(self) -> Layout:
        return self._required().layout

    def properties(self) -> Mapping[str, str]:
        """Return the properties of the latest write, or an empty mapping if the table does not exist."""
        return definition.properties if (definition := self.definition()) else {}

    def partitions(self) -> list[Partition]:
        return sorted({part.partition for part in self._required().parts})

    def has_written(self, write_id: str) -> bool:
        """Return whether a write with this ID has been published."""
        return _path_safe_token(write_id) in (
            write.partition("-")[2] for write in self._writes()
        )

    def read(self, version: str | None = None) -> DataFrame:
        """Read the table by path. Partition values keep their type: ``06`` stays a string."""
        definition = self._required(version)
        return self._scan(definition.layout, definition.parts)

    def read_parts(self, parts: Iterable[Part]) -> DataFrame:
        """Read only the given parts, without listing or opening the files of other parts."""
        return self._scan(self.layout(), list(parts))

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Like ``read_parts``, for all parts of the given partitions."""
        definition = self._required()
        requested = {(), *partitions}
        return self._scan(
            definition.layout,
            [part for part in definition.parts if part.partition in requested],
        )

    def read_with_source(self) -> DataFrame:
        """Like ``read``, adding each row's file name (``source_file``) and index in that file (``source_row``)."""
        definition = self._required()
        metadata_exprs = (
            "_metadata.file_name AS source_file",
            "_metadata.row_index AS source_row",
        )
        return self._scan(definition.layout, definition.parts, *metadata_exprs)

    def read_stream(self) -> DataFrame:
        """Stream the current rows and all later appends. Overwritten partitions are emitted as new rows."""
        version, layout, parts, _ = self._required()
        df = stream_files(self.spark, self.location, "", layout.schema_with_write)
        write_col = col(WRITE_COLUMN)
        in_snapshot = concat_ws("/", write_col, *layout.partition_by).isin(
            [part.key for part in parts]
        )
        return df.filter(
            in_snapshot | (write_col > version) | write_col.isNull()
        ).select(*layout.schema.names)

    def register(self) -> None:
        """Atomically expose the table's current parts under its catalog name."""
        database = self.name.rpartition(".")[0]
        definition = self._required()
        if database:
            create_database(
                self.spark, database, f"{get_parent_path(self.location)}/.database"
            )
        register_parts(
            self.spark, self.name, self.location, definition.layout, definition.parts
        )

    def unused_paths(self) -> list[str]:
        """List superseded files and orphaned staging directories.

        They are safe to delete only when no write, and no read of an older version, is in progress.
        """
        all_parts = {
            part for write in self._writes() for part in self._required(write).parts
        }
        superseded_dirs = (
            f"{self.location}/{part.path}"
            for part in sorted(all_parts - set(self._required().parts))
        )
        staging_dirs = self._files.glob(self.location, ".staged/*")
        return [
            path
            for folder in superseded_dirs
            for path in self._files.glob(folder, "*.parquet")
        ] + staging_dirs

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> None:
        """Create the table, or overwrite all its rows and its layout."""
        self._write(
            df, Layout.of(df, partition_by), lambda partition, written: False, **options
        )

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        also_clear: Iterable[Partition] = (),
        **options,
    ) -> None:
        """Append rows, creating the table if needed. Existing rows in the ``also_clear`` partitions are removed."""
        cleared = set(also_clear)
        layout = self._layout_with(df, partition_by)
        self._write(
            df, layout, lambda partition, written: partition not in cleared, **options
        )

    def overwrite_partitions(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        also_clear: Iterable[Partition] = (),
        **options,
    ) -> None:
        """Overwrite only the partitions present in ``df`` or listed in ``also_clear``."""
        cleared = set(also_clear)
        layout = self._layout_with(df, partition_by)
        self._write(
            df,
            layout,
            lambda partition, written: partition not in cleared | written,
            **options,
        )

    def _write(
        self,
        df: DataFrame,
        layout: Layout,
        should_retain: Callable[[Partition, set[Partition]], bool],
        *,
        write_id: str | None = None,
        audit: Audit | None = None,
        properties: Mapping[str, str] | None = None,
        max_rows_per_file: int | None = None,
    ) -> None:
        """Write, audit and publish ``df``.

        ``should_retain`` decides whether a partition keeps its existing rows, given the partitions just written.
        """
        if write_id is None or not self.has_written(write_id):
            staging_dir = f"{self.location}/.staged/{uuid.uuid4().hex}"
            writer = df.write.partitionBy(*layout.partition_by)
            (
                writer.option("maxRecordsPerFile", max_rows_per_file)
                if max_rows_per_file
                else writer
            ).parquet(staging_dir)
            if audit:
                audit(
                    self.spark.read.schema(layout.schema)
                    .parquet(escape_glob(staging_dir))
                    .select(*layout.schema.names)
                )
            self._publish(
                staging_dir,
                layout,
                should_retain,
                _path_safe_token(write_id or staging_dir),
                properties or {},
            )
        if self.name:
            self.register()

    def _publish(
        self,
        staging_dir: str,
        layout: Layout,
        should_retain: Callable,
        token: str,
        properties: Mapping[str, str],
    ) -> None:
        folders = self._partition_folders(staging_dir, layout)
        with _publish_lock:
            self._adopt()
            previous = self.definition()
            version = f"{int(previous.version.partition('-')[0]) + 1 if previous else 1:08}-{token}"
            new_parts = [Part(version, folder) for folder in folders]
            written = {part.partition for part in new_parts}
            retained_parts = (
                [
                    part
                    for part in previous.parts
                    if should_retain(part.partition, written)
                ]
                if previous
                else []
            )
            definition = Definition(
                version, layout, (*retained_parts, *new_parts), dict(properties)
            )
            self._files.write_text(
                f"{staging_dir}/{DEFINITION_FILE}", definition.to_json()
            )
            self._files.move(staging_dir, f"{self.location}/{Part(version).path}")
        log.info("published %s of %s", version, self.location)

    def _adopt(self) -> None:
        """Migrate externally written files to version 0. If interrupted, the next write resumes the migration."""
        target_dir = f"{self.location}/{Part(_ADOPTED_WRITE).path}"
        if not self.version() and (inferred := self.definition()):
            adopted = inferred._replace(
                version=_ADOPTED_WRITE,
                parts=[Part(_ADOPTED_WRITE, part.folder) for part in inferred.parts],
            )
            self._files.write_text(f"{target_dir}/{DEFINITION_FILE}", adopted.to_json())
        if self.version() == _ADOPTED_WRITE:
            for name in self._files.children(
                self.location, skip=("_", ".", f"{WRITE_COLUMN}=")
            ):
                self._files.move(f"{self.location}/{name}", f"{target_dir}/{name}")

    def _scan(
        self, layout: Layout, parts: Sequence[Part], *extra_exprs: str
    ) -> DataFrame:
        """Read ``parts``, selecting the layout's columns plus ``extra_exprs``."""
        if not parts and not extra_exprs:
            return create_small_df(self.spark, [], layout.schema)
        paths = [
            escape_glob(f"{self.location}/{part.path}")
            for part in parts or [Part(self.version())]
        ]
        df = (
            self.spark.read.schema(layout.schema_with_write)
            .option("basePath", self.location)
            .parquet(*paths)
        )
        return df.selectExpr(
            *[f"`{name}`" for name in layout.schema.names], *extra_exprs
        )

    def _writes(self) -> list[str]:
        split_names = (
            name.partition("=") for name in self._files.children(self.location)
        )
        return [write for column, _, write in split_names if column == WRITE_COLUMN]

    def _required(self, version: str | None = None) -> Definition:
        definition = self.definition(version)
        if definition is None:
            raise FileNotFoundError(f"there is no table at {self.location}")
        return definition

    def _layout_with(self, df: DataFrame, partition_by: Sequence[str]) -> Layout:
        definition = self.definition()
        incoming_layout = Layout.of(df, partition_by)
        return (
            definition.layout.extended_by(incoming_layout)
            if definition
            else incoming_layout
        )

    def _definition_of_files(self) -> Definition | None:
        folder, partition_by = self.location, []
        while (names := self._files.children(folder)) and "=" in names[0]:
            partition_by.append(names[0].partition("=")[0])
            folder = f"{folder}/{names[0]}"
        if not names:
            return None
        fields = self.spark.read.parquet(escape_glob(folder)).schema.fields
        fields += [StructField(name, StringType()) for name in partition_by]
        layout = Layout(StructType(fields), tuple(partition_by))
        parts = tuple(
            Part("", folder)
            for folder in self._partition_folders(self.location, layout)
        )
        return Definition("", layout, parts, {})

    def _partition_folders(self, root: str, layout: Layout) -> list[str]:
        """List the partition directories under ``root`` as relative paths."""
        if not layout.partition_by:
            return [""]
        paths = self._files.glob(
            root, "/".join(f"{name}=*" for name in layout.partition_by)
        )
        return [
            "/".join(path.split("/")[-len(layout.partition_by) :]) for path in paths
        ]


def _path_safe_token(write_id: str) -> str:
    """Hash the write ID into a token that is safe to use in a directory name."""
    return hashlib.sha256(write_id.encode()).hexdigest()[:20]
