"""Write streams to versioned tables with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from farewell.session import is_local
from farewell.sources.versioned import VersionedTable

# State that retains every ID outgrows the heap, so default to RocksDB unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Serialize query startup so one query cannot unset the session settings that another is about to copy.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger interval. Without ``every_seconds``, the query processes available files and stops."""

    files_per_batch: int | None = None
    every_seconds: int | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    folder: str,
    pace: Pace,
    output_mode: str = "update",
) -> None:
    """Call ``write_batch`` for each micro-batch, with a batch name that is stable across replays after a failure."""
    trigger = (
        {"processingTime": f"{pace.every_seconds} seconds"}
        if pace.every_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/_progress")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"micro-batch-{batch_id}")
        )
    )
    with _QUERY_START_LOCK, _temporary_state_settings(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def store_stateful(table: VersionedTable, rows: DataFrame, batch: str) -> None:
    """Idempotently write a stateful stream's micro-batch to a table.

    A replayed batch is not written again, but it must still be evaluated so that Spark commits its state.
    """
    if batch in table.batches:
        rows.write.format("noop").mode("append").save()
    else:
        table.add(rows, batch)


def upsert_stream(
    stream: DataFrame, path: str, key_columns: tuple[str, ...], pace: Pace
) -> DataFrame:
    """Upsert a stateful stream into the table at ``path``, and return the table."""
    table = VersionedTable(stream.sparkSession, path, stream.schema, key_columns)
    run_stream(stream, partial(store_stateful, table), path, pace)
    return table.read()


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. They are only needed at startup, when a query copies the session config."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
