"""A table store with atomic commits across all tables in an output folder.

Spark writes every result to a new folder and never overwrites data. A small JSON manifest in ``_commits`` lists
the folders that make up each table. A job that fails before committing leaves the previous version intact, readers
keep the snapshot they opened, and if two jobs start from the same version, only the first commit succeeds.

Exports are for tools that do not read manifests, so the commit also moves each export to a fixed path.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewlens.schema import SchemaMismatch
from crewlens.sources.csv_files import read_csv, write_csv
from crewlens.sources.files import Location
from crewlens.sources.key_ranges import (
    KeyRange,
    find_files_for_keys,
    compute_file_key_ranges,
    write_range_partitioned,
)
from crewlens.sources.literal import literal_table
from crewlens.sources.scratch import ScratchTable, create_temporary_folder

# Tiered compaction: this many appended folders are merged into one, as are this many merged folders, and so on.
APPEND_COMPACTION_THRESHOLD = 8

_DATA_FOLDER_PATTERN = re.compile(r"\w+/\d{6,}-[0-9a-f]{12}")


@dataclass
class _ManifestEntry:
    """A table's metadata and data locations: whole ``folders``, plus individual ``files`` tracked for upserts."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    files: dict[str, KeyRange] = field(default_factory=dict)
    appends: int = 0
    format: str = "parquet"
    stamp: str | None = None

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)


class Store:
    """The tables in one folder: a snapshot of the latest commit, plus this instance's subsequent writes.

    Without a folder, the store is temporary and lasts until the application ends. ``notes`` is a small
    metadata dictionary committed with the tables, which jobs use to track their progress.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            create_temporary_folder(spark)
            if folder is None
            else Location(spark, folder)
        ).path
        self._root = Location(spark, self.folder)
        self._lock = threading.Lock()
        self._drafts: dict[str, str] = {}
        self.version = self._newest_version()
        manifest = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def paths(self, name: str) -> list[str]:
        """Return the folders and files that hold exactly the table's current rows, for external readers."""
        entry = self._entry(name)
        return [
            self._path(relative_path)
            for relative_path in [*entry.folders, *entry.files]
        ]

    def unused_paths(self) -> list[str]:
        """Return orphaned folders left by replaced tables and unfinished jobs.

        They are safe to delete once no job or reader is active.
        """
        names = [
            name for name in self._root.children() if not name.startswith(("_", "."))
        ]
        existing = {
            f"{name}/{child}"
            for name in names
            for child in (self._root / name).children()
        }
        referenced = {
            "/".join(path.split("/")[:2])
            for e in self._tables.values()
            for path in [*e.folders, *e.files]
        }
        return [
            f"{self.folder}/{folder}"
            for folder in sorted(existing - referenced)
            if _DATA_FOLDER_PATTERN.fullmatch(folder)
        ]

    def stamp(self, name: str) -> str | None:
        """Return the input fingerprint recorded by the table's writer, if any."""
        return self._tables[name].stamp if name in self else None

    def read(self, name: str) -> DataFrame:
        entry = self._entry(name)
        return self._scan([*entry.folders, *entry.files], entry)

    def read_keys(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return rows matching the given integer keys, pruning files by key range. Evaluates ``keys_df`` twice."""
        entry = self._entry(name)
        return self._scan(self._files_near(entry, keys_df), entry).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def replace(self, name: str, df: DataFrame, stamp: str | None = None) -> DataFrame:
        """Replace a table's contents with ``df`` and return a DataFrame that reads the written data."""
        folder = self._write(name, df)
        with self._lock:
            self._tables[name] = _ManifestEntry(
                df.schema.jsonValue(), [folder], stamp=stamp
            )
        return self.read(name)

    def export(self, name: str, df: DataFrame, file_format: str = "csv") -> DataFrame:
        """Like ``replace``, but the commit moves the files to ``<name>`` for CSV or ``<name>.parquet`` for Parquet.

        The previous export is retained and listed by ``unused_paths``. The returned DataFrame is only valid until
        the commit.
        """
        staging = self._new_folder("exports")
        target = {"csv": name, "parquet": f"{name}.parquet"}[file_format]
        if file_format == "csv":
            write_csv(df, self._path(staging))
        else:
            df.write.parquet(self._path(staging))
        with self._lock:
            self._tables[name] = _ManifestEntry(
                df.schema.jsonValue(), [target], format=file_format
            )
            self._drafts[target] = staging
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Compaction keeps the folder count logarithmic in the number of appends."""
        self._add_folder(
            name, self._entry_to_extend(name, df.schema), self._write(name, df)
        )

    def upsert(
        self, name: str, df: DataFrame, key: str, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by ``key`` and delete existing rows whose keys are in ``removed``.

        Keys in ``df`` must be unique, non-null integers. Only files that may contain an affected key are rewritten.
        """
        entry = self._entry_to_extend(name, df.schema)
        with ScratchTable(self.spark) as scratch:
            df = scratch.save(df)
            keys_df = (
                df.select(key)
                if removed is None
                else df.select(key).union(removed.select(key))
            )
            affected_files = self._files_near(entry, keys_df)
            unchanged_files = {
                file: entry.files[file] for file in entry.files.keys() - affected_files
            }
            if max_rows := df.count() + sum(
                entry.files[file][2] for file in affected_files
            ):
                merged_df = df.unionByName(
                    self._scan(affected_files, entry).join(keys_df, key, "left_anti")
                )
                folder = self._new_folder(name)
                write_range_partitioned(
                    merged_df,
                    max_rows,
                    key,
                    unchanged_files.values(),
                    self._path(folder),
                )
                entry.files = unchanged_files | self._measure([folder], entry, key)

    def route(
        self,
        df: DataFrame,
        destination: Column,
        tables: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> None:
        """Write each row to its ``destination`` table in one pass. ``tables`` maps table names to their columns."""
        folder = self._new_folder("routed")
        df.withColumn("table", destination).write.partitionBy("table").parquet(
            self._path(folder)
        )
        partitions = (self._root / folder).children()
        for name, columns in tables.items():
            if not append:
                self.drop(name)
            entry = self._entry_to_extend(name, df.select(*columns).schema)
            if f"table={name}" in partitions:
                self._add_folder(name, entry, f"{folder}/table={name}")

    def drop(self, name: str) -> None:
        """Remove a table from the manifest if it exists, without deleting its files."""
        with self._lock:
            self._tables.pop(name, None)

    def commit(self) -> None:
        """Commit all pending writes. Raises ``FileExistsError`` if a concurrent job committed first."""
        with self._lock:
            version = self.version + 1
            tables = {name: asdict(entry) for name, entry in self._tables.items()}
            self._commit_file(version).create_text(
                json.dumps({"notes": self.notes, "tables": tables})
            )
            self.version = version
            while self._drafts:
                target, staging = (
                    self._root / folder for folder in self._drafts.popitem()
                )
                if target.exists():
                    target.move_to(self._root / self._new_folder("exports"))
                staging.move_to(target)

    def _commit_file(self, version: int) -> Location:
        return self._root / f"_commits/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by binary search. Versions are consecutive, so no directory listing is needed."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self:
            raise KeyError(f"{self.folder} has no table {name}")
        return self._tables[name]

    def _entry_to_extend(self, name: str, schema: StructType) -> _ManifestEntry:
        with self._lock:
            entry = self._tables.setdefault(name, _ManifestEntry(schema.jsonValue()))
        if entry.struct.simpleString() != schema.simpleString():
            raise SchemaMismatch(
                f"{name} is {entry.struct.simpleString()}, not {schema.simpleString()}"
            )
        return entry

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def _path(self, relative_path: str) -> str:
        return f"{self.folder}/{self._drafts.get(relative_path, relative_path)}"

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self._new_folder(name)
        df.write.parquet(self._path(folder))
        return folder

    def _scan(self, relative_paths: Sequence[str], entry: _ManifestEntry) -> DataFrame:
        paths = [self._path(relative_path) for relative_path in relative_paths]
        if not paths:
            return literal_table(self.spark, [], entry.struct)
        if entry.format == "csv":
            return read_csv(self.spark, paths, entry.struct)
        return self.spark.read.schema(entry.struct).parquet(
            *paths, recursiveFileLookup=True
        )

    def _add_folder(self, name: str, entry: _ManifestEntry, folder: str) -> None:
        entry.folders.append(folder)
        entry.appends += 1
        num_to_compact, appends = 1, entry.appends
        while appends % APPEND_COMPACTION_THRESHOLD == 0:
            num_to_compact = num_to_compact + APPEND_COMPACTION_THRESHOLD - 1
            appends = appends // APPEND_COMPACTION_THRESHOLD
        if num_to_compact > 1:
            entry.folders[-num_to_compact:] = [
                self._write(name, self._scan(entry.folders[-num_to_compact:], entry))
            ]

    def _files_near(self, entry: _ManifestEntry, keys_df: DataFrame) -> list[str]:
        if entry.folders:
            entry.files |= self._measure(entry.folders, entry, keys_df.columns[0])
            entry.folders, entry.appends = [], 0
        return find_files_for_keys(entry.files, keys_df)

    def _measure(
        self, folders: Sequence[str], entry: _ManifestEntry, key: str
    ) -> dict[str, KeyRange]:
        relative_path = F.regexp_extract(
            "_metadata.file_path", f".*/((?:{'|'.join(map(re.escape, folders))})/.+)", 1
        )
        return compute_file_key_ranges(self._scan(folders, entry), key, relative_path)
