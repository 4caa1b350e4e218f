"""Versioned, crash-safe Parquet snapshots that any Parquet reader can open.

Spark's overwrite mode deletes the old files before it writes the new ones. The table is lost if
the job fails in between, or if it reads the table it is overwriting. Here every write is staged in
a folder that readers ignore. A commit record then marks it as complete, and the old and new parts
(files or partition folders) are swapped::

    orders/
        part-*.parquet               data of the current version only
        _versions/00000002.json      commit record listing that version's parts
        _aside/v1-3f9c.../           inactive parts: superseded or uncommitted

If a job is interrupted during the swap, the library still reads the correct parts, and the next
writer completes it. A snapshot supports one writer at a time, and must be re-read after each write.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from shopmirror.errors import SnapshotExistsError, SnapshotNotFoundError
from shopmirror.storage import files
from shopmirror.storage.journal import CommitLog

RETAINED_VERSIONS = 3

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RESERVED_FOLDERS = {"_aside", "_versions"}

# Folders written by this process, keyed by path. Only these are ever deleted.
_written: dict[str, files.TemporaryFolder] = {}


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: one ``name=value`` folder per value of a date or integer SQL ``expression``.

    The expression must be deterministic across sessions, regardless of the session time zone.

    ``gather`` rebalances by partition value before the write, splitting large partitions across
    tasks. Without it every task writes a file to every partition, which is fine if there are few.
    """

    name: str
    expression: str
    gather: bool = True

    @property
    def value(self) -> Column:
        """The partition expression as a column."""
        return F.expr(self.expression)

    def among(self, partitions: Collection[str | None]) -> Column:
        """Build a predicate matching rows in ``partitions``, whose values are given as strings."""
        value_str = F.coalesce(self.value.cast("string"), F.lit(_NULL_PARTITION))
        return value_str.isin(
            [_NULL_PARTITION if value is None else value for value in partitions]
        )

    def folder_name(self, value: object) -> str:
        """Return the partition folder name for ``value``."""
        return f"{self.name}={_NULL_PARTITION if value is None else value}"


@dataclass(frozen=True)
class Version:
    """Metadata for one snapshot version. ``parts`` maps each part to the ID of its write."""

    number: int
    parts: Mapping[str, str]
    schema: StructType
    partitioning: Partitioning | None
    properties: Mapping[str, object]

    def partitions_of(self, rows: DataFrame) -> list[str | None] | None:
        """Return the distinct partition values of ``rows`` as strings, or None if unpartitioned."""
        if self.partitioning is None:
            return None
        values_df = rows.select(self.partitioning.value.cast("string")).distinct()
        return [value for (value,) in values_df.collect()]

    def parts_of(self, partitions: Collection[object] | None) -> list[str]:
        """Return the parts for the given partition values, or all parts if None."""
        if partitions is None:
            return list(self.parts)
        if partitions and self.partitioning is None:
            raise ValueError("The snapshot is not partitioned")
        return sorted(
            self.parts.keys() & {self.partitioning.folder_name(v) for v in partitions}
        )


class Snapshot:
    """A versioned Parquet copy of one table.

    The latest ``keep_versions`` versions are retained, or all of them if None. Older versions are
    deleted if this process wrote them; ``obsolete_paths`` lists those left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keep_versions: int | None = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._keep_versions = keep_versions
        self._aside = f"{self.path}/_aside"
        self._journal = CommitLog(spark, f"{self.path}/_versions")

    def exists(self) -> bool:
        """Return whether any version has been committed. Uncommitted files are ignored."""
        return self._journal.has(1)

    def require_absent(self) -> None:
        """Raise if the path already contains a snapshot or untracked files."""
        if self.exists():
            raise SnapshotExistsError(f"A snapshot already exists at {self.path}")
        self._refuse(set(files.list_names(self.spark, self.path)) - _RESERVED_FOLDERS)

    def version(self, number: int | None = None) -> Version:
        """Load the metadata of version ``number``, defaulting to the current version."""
        number = self._journal.last_number() if number is None else number
        if not self._journal.has(number):
            description = f"version {number}" if number else "complete snapshot"
            raise SnapshotNotFoundError(f"There is no {description} at {self.path}")
        record = self._journal.read(number)
        return Version(
            number,
            record["parts"],
            StructType.fromJson(record["schema"]),
            record["partitioning"] and Partitioning(**record["partitioning"]),
            record["properties"],
        )

    def settle(self) -> Version:
        """Complete any interrupted swap and return the current version as the base for a write."""
        version = self.version()
        self._show(version)
        return version

    def read(
        self,
        version: Version | None = None,
        *,
        partitions: Collection[object] | None = None,
        schema_from_files: bool = False,
    ) -> DataFrame:
        """Read the current or the given version, optionally limited to ``partitions``.

        Uses the schema recorded at write time, which avoids a Spark job for schema inference.
        Audits pass ``schema_from_files`` to infer it from the files instead.
        """
        version = version or self.version()
        inactive = self._require_kept(version)
        paths = [
            inactive.get(part, f"{self.path}/{part}")
            for part in version.parts_of(partitions)
        ]
        if schema_from_files and paths:
            return self.spark.read.parquet(*paths)
        return self.spark.read.schema(version.schema).parquet(*paths)

    def create(
        self, rows: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Write the first version and read it back. Raise if the snapshot already exists."""
        self.require_absent()
        return self.publish(self._write(rows, partitioning, 1))

    def replace(
        self, rows: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Overwrite data and partitioning, then read back. ``rows`` may come from this snapshot."""
        return self.publish(self.stage(rows, partitioning))

    def revise(
        self,
        base: Version,
        rows: DataFrame,
        *,
        partitions: Collection[object] | None = None,
        properties: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Publish a new version on top of ``base`` (as returned by ``settle``) and read it back.

        If ``partitions`` is given, only those are overwritten: a listed partition without new rows
        becomes empty, and unlisted ones keep their files. ``properties`` are committed with the data.
        """
        superseded = set(base.parts_of(partitions))
        # An empty partitioned table stores its schema in a placeholder file; any revision drops it.
        retained_parts = {
            part: write_id
            for part, write_id in base.parts.items()
            if part not in superseded and ("=" in part or base.partitioning is None)
        }
        staged = self._write(rows, base.partitioning, base.number + 1, retained_parts)
        return self.publish(
            replace(staged, properties={**base.properties, **(properties or {})})
        )

    def append(self, base: Version, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to ``base`` as a new version, rewriting only the affected partitions."""
        affected_partitions = base.partitions_of(rows) or []
        if affected_partitions:
            rows = self.read(base, partitions=affected_partitions).unionByName(rows)
        return self.revise(base, rows, partitions=affected_partitions)

    def restore(self, number: int) -> DataFrame:
        """Roll back by republishing an earlier version. No data is copied."""
        target_version = self.version(number)
        self._require_kept(target_version)
        return self.publish(replace(target_version, number=self.settle().number + 1))

    def stage(
        self, rows: DataFrame, partitioning: Partitioning | None = None
    ) -> Version:
        """Write the next version without making it visible to readers."""
        if self.exists():
            return self._write(rows, partitioning, self.settle().number + 1)
        self.require_absent()
        return self._write(rows, partitioning, 1)

    def publish(self, version: Version) -> DataFrame:
        """Commit a staged version as the current one and read it back."""
        record = {
            "parts": version.parts,
            "schema": version.schema.jsonValue(),
            "partitioning": version.partitioning and asdict(version.partitioning),
            "properties": version.properties,
        }
        self._journal.write(version.number, record)
        self._show(version)
        if self._keep_versions and version.number > self._keep_versions:
            self.trim(self._keep_versions)
        paths = [f"{self.path}/{part}" for part in version.parts]
        return self.spark.read.schema(version.schema).parquet(*paths)

    def trim(self, keep_versions: int) -> list[str]:
        """Delete the obsolete paths that this process wrote, and return the remaining ones."""
        remaining_paths = []
        for path in self.obsolete_paths(keep_versions):
            if folder := _written.pop(path, None):
                folder.remove()
            else:
                remaining_paths.append(path)
        return remaining_paths

    def spare(self, version: Version) -> None:
        """Protect a version's files from deletion by ``trim``."""
        for write_id in version.parts.values():
            _written.pop(f"{self._aside}/{write_id}", None)

    def obsolete_paths(
        self, keep_versions: int = RETAINED_VERSIONS, pinned_version: int | None = None
    ) -> list[str]:
        """List paths unreferenced by the latest versions or ``pinned_version``, for a retention job.

        Orphan files from failed writes are listed once a later write has succeeded. Files of a
        write in progress are never listed.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        latest_number = self._journal.last_number()
        retained = filter(
            None, [*range(1, latest_number + 1)[-keep_versions:], pinned_version]
        )
        referenced = {
            item for number in retained for item in self.version(number).parts.items()
        }
        referenced_write_ids = {write_id for _, write_id in referenced}
        obsolete = []
        for write_id in files.list_names(self.spark, self._aside):
            folder = f"{self._aside}/{write_id}"
            if write_id in referenced_write_ids:
                unused = [
                    part
                    for part in self._parts_in(folder)
                    if (part, write_id) not in referenced
                ]
                obsolete += [f"{folder}/{part}" for part in sorted(unused)]
            elif int(write_id[1:].partition("-")[0]) <= latest_number:
                obsolete.append(folder)
        return obsolete

    def _parts_in(self, folder: str) -> set[str]:
        """Return the entry names in ``folder``, excluding those that Parquet readers ignore."""
        return {
            name for name in files.list_names(self.spark, folder) if name[0] not in "_."
        }

    def _parts_aside(self, version: Version) -> dict[str, str]:
        """Map the version's inactive parts (those under ``_aside``) to their paths."""
        return {
            part: f"{self._aside}/{write_id}/{part}"
            for write_id in set(version.parts.values())
            for part in self._parts_in(f"{self._aside}/{write_id}")
            if version.parts.get(part) == write_id
        }

    def _require_kept(self, version: Version) -> dict[str, str]:
        inactive = self._parts_aside(version)
        if self._journal.has(version.number + 1):
            superseded = version.parts.items() - self.version().parts.items()
            if any(part not in inactive for part, _ in superseded):
                raise SnapshotNotFoundError(
                    f"Version {version.number} of {self.path} is not kept"
                )
        return inactive

    def _show(self, version: Version) -> None:
        """Move superseded parts out of the table folder, then move this version's parts in."""
        incoming = self._parts_aside(version)
        outgoing = self._parts_in(self.path) - (version.parts.keys() - incoming.keys())
        previous = (
            self.version(version.number - 1).parts
            if outgoing and version.number > 1
            else {}
        )
        self._refuse(outgoing - previous.keys())
        for part in outgoing:
            files.move(
                self.spark,
                f"{self.path}/{part}",
                f"{self._aside}/{previous[part]}/{part}",
            )
        for part, path in incoming.items():
            files.move(self.spark, path, f"{self.path}/{part}")

    def _refuse(self, untracked: set[str]) -> None:
        if untracked:
            raise SnapshotExistsError(
                f"{self.path} holds foreign content: {min(untracked)}"
            )

    def _write(
        self,
        rows: DataFrame,
        partitioning: Partitioning | None,
        number: int,
        retained_parts: Mapping[str, str] | None = None,
    ) -> Version:
        folder = files.TemporaryFolder(self.spark, self._aside, f"v{number}-")
        retained_parts = retained_parts or {}
        _written[folder.path] = folder
        if partitioning is None:
            rows.write.parquet(folder.path)
        else:
            _write_partitions(rows, partitioning, folder.path)
            if not retained_parts and not self._parts_in(folder.path):
                rows.limit(0).write.mode("append").parquet(folder.path)
        new_parts = dict.fromkeys(sorted(self._parts_in(folder.path)), folder.name)
        if conflicts := new_parts.keys() & retained_parts.keys():
            raise ValueError(
                f"The rows reach into {min(conflicts)}, which was not to be revised"
            )
        return Version(
            number, {**retained_parts, **new_parts}, rows.schema, partitioning, {}
        )


def _write_partitions(rows: DataFrame, partitioning: Partitioning, path: str) -> None:
    partition_col = partitioning.name
    if partition_col.lower() in map(str.lower, rows.columns):
        raise ValueError(
            f"The partition name {partition_col!r} is already that of a column"
        )
    output_df = rows.withColumn(partition_col, partitioning.value)
    if not isinstance(
        output_df.schema[partition_col].dataType, DateType | IntegralType
    ):
        raise ValueError(f"{partitioning.expression!r} must give a date or an integer")
    if partitioning.gather:
        output_df = output_df.hint("rebalance", partition_col)
    output_df.write.partitionBy(partition_col).parquet(path)


class SnapshotStore:
    """One snapshot per table under a common root. Can be used as a job's source."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keep_versions: int | None = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self._keep_versions = keep_versions
        self.root = str(root).rstrip("/")
        self._sets = CommitLog(spark, f"{self.root}/_sets")

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table's snapshot, inferring the schema from its files."""
        return self.snapshot(table).read(schema_from_files=True)

    def snapshot(self, table: str) -> Snapshot:
        """Return the snapshot of ``table``, which may not have been written yet."""
        return Snapshot(self.spark, f"{self.root}/{table}", self._keep_versions)

    def quarantine(self, table: str) -> Snapshot:
        """Return the quarantine snapshot for rows rejected from ``table``."""
        return self.snapshot(f"{table}_quarantine")

    def seed(
        self,
        table: str,
        rows: DataFrame | Callable[[], DataFrame],
        partitioning: Partitioning | None = None,
    ) -> Snapshot:
        """Return the snapshot of ``table``, creating it from ``rows`` if it doesn't exist.

        Pass a callable to load the rows lazily if they are unneeded or unavailable after creation.
        """
        snapshot = self.snapshot(table)
        if snapshot.exists():
            snapshot.settle()
        else:
            snapshot.create(rows() if callable(rows) else rows, partitioning)
        return snapshot

    def seed_empty(self, table: str, schema: str) -> Snapshot:
        """Return the snapshot of ``table``, creating an empty one if it doesn't exist."""
        return self.seed(table, self.spark.read.schema(schema).parquet())

    def publish_set(self, staged_versions: Mapping[str, Version]) -> None:
        """Publish staged versions of several tables, then record them as a consistent set."""
        for table, version in staged_versions.items():
            self.snapshot(table).spare(version)
            self.snapshot(table).publish(version)
        version_numbers = {
            table: version.number for table, version in staged_versions.items()
        }
        self._sets.write(self._sets.last_number() + 1, version_numbers)

    def last_set(self) -> dict[str, DataFrame]:
        """Read the tables as of the last published set, ignoring any later writes."""
        tables = {}
        for table, number in self._last_set_versions().items():
            snapshot = self.snapshot(table)
            tables[table] = snapshot.read(snapshot.version(number))
        if not tables:
            raise SnapshotNotFoundError(
                f"No set of snapshots was published at {self.root}"
            )
        return tables

    def obsolete_paths(self, keep_versions: int = RETAINED_VERSIONS) -> list[str]:
        """List the obsolete paths of all snapshots, excluding those referenced by the last set."""
        pinned_versions = self._last_set_versions()
        return [
            path
            for table in files.list_names(self.spark, self.root)
            for path in self.snapshot(table).obsolete_paths(
                keep_versions, pinned_versions.get(table)
            )
        ]

    def _last_set_versions(self) -> dict[str, int]:
        latest_number = self._sets.last_number()
        return self._sets.read(latest_number) if latest_number else {}
