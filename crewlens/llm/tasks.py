"""Helpers for running NumPy code on bounded batches of rows inside Spark tasks."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewlens.llm.arrays import compute_batch_offsets, find_run_offsets
from crewlens.sources.scratch import materialize, create_temporary_folder

# The columns of an output batch, in schema order: Arrow arrays, NumPy arrays or lists.
Columns = Sequence

TEXT_BATCH_BYTES = 1 << 19
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package = weakref.WeakSet()
_ship_package_lock = threading.Lock()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate rows with a non-null ``doc_id`` by id and ``text``. Texts are compared only for duplicate ids."""
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = materialize(counts.where(F.col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    deduplicated = docs.join(duplicate_ids, join_condition, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.join(duplicate_ids, join_condition, "left_anti").union(deduplicated)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns instead of record batches."""
    _ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    docs: DataFrame,
    work: Callable[[list[bytes]], Columns],
    schema: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the columns that ``work`` computes from its UTF-8 text, without a shuffle."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, texts in iter_text_batches(batches, batch_bytes):
            yield rows["doc_id"], *work(texts)

    return map_batches(
        select_id_and_text(docs), process_partition, f"doc_id long, {schema}"
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """Filter rows by a predicate on their UTF-8 text, without a shuffle. The other columns stay in the JVM."""
    _ship_package(docs.sparkSession)

    @F.arrow_udf("boolean")
    def matches_predicate(column: pa.Array) -> pa.Array:
        masks = [
            predicate(texts)
            for _, texts in iter_text_batches([pa.record_batch({"text": column})])
        ]
        return pa.array(np.concatenate([np.zeros(0, bool), *masks]))

    return docs.where(matches_predicate(F.col("text").cast("string")))


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(rows, texts)`` batches with roughly ``batch_bytes`` of ``text`` each. A text is never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in pairwise(compute_batch_offsets(lengths, batch_bytes)):
            rows = batch.slice(start, stop - start)
            yield rows, as_bytes(rows["text"])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert strings to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``work`` with batches of complete groups and the row offsets of the group boundaries.

    This avoids the per-group call overhead of ``applyInArrow`` on small groups. The keys must be non-null integers,
    and the caller must ensure that every group has a bounded size.
    """

    def find_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_offsets(*columns_to_numpy(batch, *keys))

    def iter_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            if last_start := find_group_offsets(batch)[-2]:
                yield pa.concat_batches([*buffer, batch.slice(0, last_start)])
                buffer = []
            buffer.append(batch.slice(last_start))
        if buffer:
            yield pa.concat_batches(buffer)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_complete_groups(batches):
            yield from work(batch, find_group_offsets(batch))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def collect_largest(
    rows: DataFrame, value: Column, limit: int, *tiebreakers: str
) -> pa.Table:
    """Collect the top ``limit`` rows by positive ``value``, in descending order. Scans the input twice.

    A plain sort and limit would send ``limit`` rows from every partition to one task. To avoid that, a log-scale
    histogram first determines the minimum value a row needs to qualify.
    """
    bucket = F.floor(16 * F.log2(value))
    min_bucket = 0
    cumulative_count = 0
    for min_bucket, count in sorted(
        rows.groupBy(bucket).count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + count) >= limit:
            break
    return (
        rows.where(bucket >= min_bucket)
        .orderBy(value.desc(), *tiebreakers)
        .limit(limit)
        .toArrow()
    )


def columns_to_numpy(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_column(matrix: np.ndarray) -> pa.ListArray:
    return list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a step's shuffle files once its result is written, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors where it is not installed."""
    package = Path(__file__).resolve().parents[1]
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package or not package.is_dir():
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        target = create_temporary_folder(spark) / f"{package.name}-modules.zip"
        target.create(content.getvalue())
        spark.sparkContext.addPyFile(target.uri)
        _contexts_with_package.add(spark.sparkContext)
