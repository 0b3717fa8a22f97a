"""Versioned Parquet tables with atomic commits, so failed jobs never expose partial writes.

Every write goes to a new folder and becomes visible only once a commit file references it.
Readers use the latest commit, so they always see a complete version of the table.
Nothing is overwritten or deleted. Each table supports only one writer at a time.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.sources import files
from tickerloom.sources.scratch import create_scratch_dir
from tickerloom.threads import map_concurrently

_log = logging.getLogger(__name__)

# An append triggers compaction when the table exceeds this many data folders.
MAX_FOLDERS = 16


class VersionedDirectory:
    """A directory whose current version consists of the data folders in its latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = posixpath.join(path, "_commits")
        self._commit = {"version": 0, "folders": [], "note": {}}
        if latest_commit_path := files.find_last_match(spark, self._commits, "*.json"):
            self._commit = json.loads(files.read_text(spark, latest_commit_path))

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._commit["version"]

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self.version > 0

    @property
    def note(self) -> dict:
        """Metadata recorded with the latest commit, such as the data's source."""
        return self._commit["note"]

    @property
    def folders(self) -> list[str]:
        """The data folders of the current version, oldest first."""
        return [posixpath.join(self.path, name) for name in self._commit["folders"]]

    def unused_folders(self) -> list[str]:
        """List data folders left by older versions and failed writes, for retention cleanup."""
        names = set(files.list_names(self.spark, self.path)) - set(
            self._commit["folders"]
        )
        return sorted(
            posixpath.join(self.path, name)
            for name in names
            if name.startswith("data-")
        )

    def new_folder(self) -> str:
        """Return a new data folder path that is invisible to readers until `commit`."""
        return posixpath.join(
            self.path, f"data-{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        )

    def commit(
        self, folders: Sequence[str], note: dict | None = None, **extra_fields
    ) -> None:
        """Commit the given folders as the current version. They must be fully written."""
        commit = {
            "version": self.version + 1,
            "folders": [posixpath.basename(folder) for folder in folders],
            "note": note or {},
            **extra_fields,
        }
        path = posixpath.join(self._commits, f"{commit['version']:012d}.json")
        files.write_text_atomically(self.spark, path, json.dumps(commit))
        self._commit = commit
        _log.info("Stored version %d of %s", self.version, self.path)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the latest folder committed by `save_files`, or `path` itself if it is unversioned."""
    versioned_dir = VersionedDirectory(spark, path)
    return versioned_dir.folders[-1] if versioned_dir.exists else path


class StoredTable(VersionedDirectory):
    """A Parquet table with atomic replace and append operations."""

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        if not self.exists:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._read(self.folders)

    def replace(self, rows: DataFrame, note: dict | None = None) -> DataFrame:
        """Replace the table's contents with `rows` and read it back."""
        self.commit([self._write(rows)], note, schema=rows.schema.jsonValue())
        return self.read()

    def append(self, rows: DataFrame, note: dict | None = None) -> DataFrame:
        """Append rows, creating the table if needed, and read back the full table."""
        folders = [*self.folders, self._write(rows)]
        if len(folders) > MAX_FOLDERS:
            folders = self._compact(folders)
        self.commit(folders, note, schema=rows.schema.jsonValue())
        return self.read()

    def replace_additions(self, rows: DataFrame, note: dict | None = None) -> DataFrame:
        """Keep the base files from the last `replace` and replace all later appends with `rows`."""
        self.commit(
            [self.folders[0], self._write(rows)], note, schema=rows.schema.jsonValue()
        )
        return self.read()

    def reuse_or_build(
        self, recipe: dict, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Reuse the table if its stored build parameters match `recipe`; otherwise rebuild it."""
        recipe = json.loads(json.dumps(recipe, default=str))
        if self.exists and self.note == recipe:
            _log.info("Reusing version %d of %s", self.version, self.path)
            return self.read()
        return self.replace(build_fn(), recipe)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(self._commit["schema"])
        ).parquet(*folders)

    def _write(self, rows: DataFrame) -> str:
        folder = self.new_folder()
        rows.write.parquet(folder)
        return folder

    def _compact(self, folders: list[str]) -> list[str]:
        """Compact recent folders, skipping leading ones larger than all later folders combined."""
        sizes = [files.size_in_bytes(self.spark, folder) for folder in folders]
        n_skipped = 0
        while n_skipped < len(folders) - 2 and sizes[n_skipped] > sum(
            sizes[n_skipped + 1 :]
        ):
            n_skipped += 1
        return [*folders[:n_skipped], self._write(self._read(folders[n_skipped:]))]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, whose upserts write only the changed rows.

    Reads deduplicate by key, keeping the row with the highest `rank` value, or the last upserted
    row if `rank` is unset. Upserts are therefore idempotent. If `order` is given, writes are sorted
    by those SQL expressions so that filters on `versions` can skip most files and Parquet pages.
    """

    _WRITTEN = "_written_in"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        rank: str | None = None,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.rank = rank or self._WRITTEN
        self.order = list(order)

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return super().read().drop(self._WRITTEN)

    def versions(self) -> DataFrame:
        """Read all rows, including superseded ones, to filter before the shuffle in `newest`."""
        return super()._read(self.folders)

    def newest(self, versions: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the version with the highest `rank` value."""
        value_columns = [name for name in versions.columns if name not in self.key]
        agg_exprs = [F.max_by(name, self.rank).alias(name) for name in value_columns]
        return versions.groupBy(*self.key).agg(*agg_exprs).select(*versions.columns)

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Upsert `changes`, which must be unique by key, and read back the full table."""
        if self.rank == self._WRITTEN:
            changes = changes.withColumn(self._WRITTEN, F.lit(self.version + 1))
        return self.append(changes)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        versions = super()._read(folders)
        return versions if len(folders) == 1 else self.newest(versions)

    def _write(self, rows: DataFrame) -> str:
        if order := [F.expr(expression) for expression in self.order]:
            rows = rows.orderBy(*order)
        return super()._write(rows)


class OutputDirectory:
    """Root directory for a job's output tables. Defaults to a temporary scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or create_scratch_dir(spark)

    def path_of(self, name: str) -> str:
        """Return the path of the named output."""
        return posixpath.join(self.path, name)

    def table(self, name: str) -> StoredTable:
        """Open a table, which may not exist yet."""
        return StoredTable(self.spark, self.path_of(name))

    def keyed_table(
        self,
        name: str,
        key: Sequence[str],
        rank: str | None = None,
        order: Sequence[str] = (),
    ) -> KeyedTable:
        """Open a table for upserts. The table may not exist yet."""
        return KeyedTable(self.spark, self.path_of(name), key, rank, order)

    def save(self, name: str, rows: DataFrame, recipe: dict | None = None) -> DataFrame:
        """Replace a table and read it back. Skip the write if it was built with this `recipe`."""
        table = self.table(name)
        return (
            table.replace(rows)
            if recipe is None
            else table.reuse_or_build(recipe, lambda: rows)
        )

    def save_all(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        recipe: dict | None = None,
    ) -> list[DataFrame]:
        """Build and save independent tables concurrently."""
        return map_concurrently(
            self.spark,
            lambda name: self.save(name, builders[name](), recipe),
            list(builders),
        )

    def save_files(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Replace an output of any format: call `write_fn` on a new folder and return its path."""
        versioned_dir = VersionedDirectory(self.spark, self.path_of(name))
        folder = versioned_dir.new_folder()
        write_fn(folder)
        versioned_dir.commit([folder])
        return folder
