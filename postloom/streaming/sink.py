"""Apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postloom.scratch import temporary_tables
from postloom.sources.warehouse import Transaction, Warehouse

# These jobs can never evict keys, so keep state in RocksDB rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_transactional_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that runs ``apply_batch`` in one transaction per micro-batch.

    The stream stops after processing the available input, unless a ``trigger_interval`` such as
    ``"1 minute"`` is given. The checkpoint is stored in the warehouse, so restarting with the same
    ``name`` resumes from it. Spark may replay the last batch after a restart. Batch ids are
    committed with the tables, so a committed batch is only evaluated to rebuild the stream's
    state and is not applied again.
    """
    progress_key = f"last_batch_of_{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = warehouse.begin()
        last_batch_id = txn.progress.get(progress_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(f"the checkpoint of {name} is older than its tables")
        if batch_id == last_batch_id:
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables(warehouse.spark):
            apply_batch(txn, batch_df)
        txn.progress[progress_key] = batch_id
        txn.commit_batch()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _with_default_conf(stream_df.sparkSession, _STATE_STORE_CONF):
        return triggered_writer.start()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the user left unset. A stream retains its startup settings."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
