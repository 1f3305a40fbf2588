"""Access to the source tables for all queries, using their declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crewlens.schema import TABLES_BY_NAME, WAREHOUSE_TABLES, Table
from crewlens.sources.files import Location, fingerprint
from crewlens.sources.literal import literal_table
from crewlens.sources.store import Store


class Warehouse:
    """A collection of tables accessed by name: ``hr.employees`` or ``hr["employees"]``.

    A table's files are listed only once, on first access, so all queries on the same ``Warehouse`` see the
    same rows.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[Table], DataFrame]):
        self.spark = spark
        self._load = loader
        self._loaded: dict[str, DataFrame] = {}

    @staticmethod
    def open(spark: SparkSession, source: Source) -> Warehouse:
        """Open a job's output folder, or a folder that holds each table as ``<name>.parquet``.

        If a table exists in both forms, the committed table takes precedence over the plain Parquet one.
        """
        return (
            source
            if isinstance(source, Warehouse)
            else _FolderWarehouse(Store(spark, source))
        )

    @staticmethod
    def of(spark: SparkSession, **dataframes: DataFrame) -> Warehouse:
        """Build a warehouse from any DataFrames, such as catalog or database tables. Omitted tables are empty."""
        tables = {
            name: TABLES_BY_NAME[name].conform(df) for name, df in dataframes.items()
        }
        return Warehouse(
            spark,
            lambda t: (
                tables[t.name]
                if t.name in tables
                else literal_table(spark, [], t.struct)
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded.setdefault(name, self._load(TABLES_BY_NAME[name]))
        return self._loaded[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES_BY_NAME:
            raise AttributeError(name)
        return self[name]

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return True

    def overlaid(self, store: Store) -> Warehouse:
        """Return a warehouse that prefers the store's versions of ``WAREHOUSE_TABLES``. Input tables are unchanged."""
        overrides = {table for table in WAREHOUSE_TABLES if table.name in store}
        return Warehouse(
            self.spark,
            lambda table: (
                store.read(table.name) if table in overrides else self[table.name]
            ),
        )

    def verified(self, table: Table) -> DataFrame:
        """Return a table after validating its source schema against the declared schema."""
        return table.conform(self[table.name])

    def fingerprint(self) -> str | None:
        """Return a fingerprint that is stable while the stored tables are unchanged, or None if unavailable."""
        return None

    def register_views(self) -> None:
        """Register each warehouse table as a temporary view of the same name in this session."""
        for table in WAREHOUSE_TABLES:
            self[table.name].createOrReplaceTempView(table.name)


Source = str | Warehouse


class _FolderWarehouse(Warehouse):
    def __init__(self, store: Store):
        super().__init__(store.spark, self._read)
        self._store = store

    def has(self, table: Table) -> bool:
        return (
            table.name in self._store
            or Location(self.spark, self._path(table)).exists()
        )

    def verified(self, table: Table) -> DataFrame:
        if table.name in self._store:
            return super().verified(table)
        return table.conform(self.spark.read.parquet(self._path(table)))

    def fingerprint(self) -> str:
        paths = []
        for table in filter(self.has, WAREHOUSE_TABLES):
            paths += (
                self._store.paths(table.name)
                if table.name in self._store
                else [self._path(table)]
            )
        return fingerprint(self.spark, paths)

    def _read(self, table: Table) -> DataFrame:
        if table.name in self._store:
            return self._store.read(table.name)
        return self.spark.read.schema(table.struct).parquet(self._path(table))

    def _path(self, table: Table) -> str:
        return f"{self._store.folder}/{table.name}.parquet"
