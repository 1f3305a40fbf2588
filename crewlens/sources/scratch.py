"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts the lineage and outlives any executor. Unlike an RDD checkpoint it also has a true size,
which lets the next join decide safely whether to broadcast it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crewlens.sources.files import TemporaryFolder

# A function that materializes a DataFrame and reads it back: ``materialize`` or ``Scratch.save``.
Save = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may only be left unset in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_shared_folder(spark))


class ScratchTable:
    """Stores the current state of an iteration or batch. Saving a new state deletes the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: TemporaryFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        folder = create_temporary_folder(self._spark)
        path = f"{folder.path}/rows"
        rows.write.parquet(path)
        self.discard()
        self._folder = folder
        return self._spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        if self._folder:
            self._folder.discard()
            self._folder = None

    def __enter__(self) -> ScratchTable:
        return self

    def __exit__(self, *error: object) -> None:
        self.discard()


class Scratch:
    """Context manager that tracks a job's intermediate tables and deletes them all on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[ScratchTable] = []

    def save(self, rows: DataFrame) -> DataFrame:
        table = ScratchTable(self._spark)
        self._tables.append(table)
        return table.save(rows)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        for table in self._tables:
            table.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. The result stays valid until the application exits."""
    return ScratchTable(rows.sparkSession).save(rows)
