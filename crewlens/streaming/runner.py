"""Helpers for reading streaming sources and applying each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.schema import Table
from crewlens.sources.files import Location
from crewlens.sources.literal import literal_table
from crewlens.sources.store import Store

StreamSource = str | DataFrame

FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession,
    arrivals: StreamSource,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return ``arrivals`` as a streaming DataFrame with the table's declared schema."""
    if isinstance(arrivals, DataFrame):
        return table.conform(arrivals)
    return (
        spark.readStream.schema(table.struct)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, however late its duplicates arrive. The streaming state holds only keys.

    Streaming ``dropDuplicates`` does no map-side deduplication. Each task therefore first drops duplicates within
    and between adjacent Arrow batches, without using the state store, so a burst of identical messages is shuffled
    as one row per partition. Spark cannot prune columns through that step, so select the required columns first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_keys = None
        for batch in batches:
            keys = batch[key].unique()
            new_keys = (
                keys
                if previous_keys is None
                else keys.filter(pc.invert(pc.is_in(keys, previous_keys)))
            )
            yield batch.take(pc.index_in(new_keys, batch[key]))
            previous_keys = keys

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def run_stream(
    name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch and commit its writes to the store.

    The batch ID is committed atomically with the data. When Spark replays a batch after a restart, the store
    therefore has either all of its changes, in which case the batch is skipped, or none. If ``process_batch`` reads
    its batch more than once, it should materialize it first so that stateful operators run only once.
    """
    spark = store.spark
    last_batch_key = f"{name}.last_batch"
    checkpoint = Location(spark, f"{store.folder}/_checkpoints/{name}")
    if last_batch_key in store.notes and not checkpoint.exists():
        raise RuntimeError(
            f"{checkpoint.path} is gone, so it is unknown which arrivals {store.folder} already holds"
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(last_batch_key, -1):
            # The batch is already committed, but must still be consumed to update Spark's streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        process_batch(batch_df)
        store.notes[last_batch_key] = batch_id
        store.commit()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", checkpoint.path).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if last_batch_key not in store.notes:
        process_batch(literal_table(spark, [], stream_df.schema))
        store.commit()
