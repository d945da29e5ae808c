"""Keep silver orders upserted from the order change feed as a Structured Stream.

Plan:

* ``readStream`` over the change files (Parquet, declared schema).
* A streaming aggregation keyed by order — ``order_id``, or ``change_id`` for
  a keyless new order — keeps ``max_by(change, (changed_at, change_id))`` in
  the state store. That state is saved in the stream's checkpoint, so a late
  change never replaces a newer one, even when the newer one arrived in an
  earlier micro-batch or before a restart, and a replayed change (same
  change_id) leaves the state unchanged.
* In ``update`` mode each micro-batch emits the current latest change of
  every order it touched. ``foreachBatch`` folds them into the warehouse's
  stored latest changes, a small table. The orders are derived from the landed
  ones and those changes, so they do not depend on how the feed was cut into
  batches. Re-running an epoch after a failure folds in the same changes again,
  which changes nothing.
* A continuous stream rewrites the orders after every micro-batch; a drain
  (:func:`run_until_drained`) rewrites them once, at its end.

State holds one row per changed order. For large feeds start the stream with
``state_store="rocksdb"`` so state lives in RocksDB on local disk (and in the
checkpoint) rather than on the executor heap; the choice is recorded in the
checkpoint and kept on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketry import schemas
from basketry.operators.merge import latest_changes
from basketry.plans import layers
from basketry.session import checkpoint_root
from basketry.sources.warehouse import Warehouse

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
STATE_STORES = {
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def change_files(path: str) -> str:
    """A stream path for the change feed.

    A folder is read as is. The file source needs a folder or a glob, so a
    single export ``.../order_changes.parquet`` becomes the glob
    ``.../order_changes*.parquet``, which also picks up later files named
    like it.
    """
    if path.endswith(".parquet"):
        return path[: -len(".parquet")] + "*.parquet"
    return path


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.ORDER_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(change_files(path))


def _take_batch(warehouse: Warehouse, table: str, rewrite_orders: bool):
    def take(batch: DataFrame, epoch_id: int) -> None:
        layers.store_changes(warehouse, batch)
        if rewrite_orders:
            layers.apply_stored_changes(warehouse, table)

    return take


def start_order_changes_merge(
    spark: SparkSession,
    changes_path: str,
    warehouse: Warehouse,
    checkpoint_name: str = "order_changes",
    table: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    state_store: str | None = None,
    rewrite_orders: bool = True,
) -> StreamingQuery:
    """Start the stream; its checkpoint is ``<spark.checkpoint.dir>/streams/<checkpoint_name>``.

    ``available_now`` drains what is there and stops; otherwise the query
    runs continuously with ``processing_time`` triggers. ``state_store``
    ("rocksdb") picks the state store for a new checkpoint; the session's
    own setting is restored once the query has started. Without ``rewrite_orders``
    the changes are only stored, for ``layers.apply_stored_changes`` to apply.
    """
    table = table or schemas.silver_name("orders")
    location = f"{checkpoint_root(spark)}/streams/{checkpoint_name}"
    writer = (
        latest_changes(read_change_stream(spark, changes_path, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", location)
        .foreachBatch(_take_batch(warehouse, table, rewrite_orders))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if state_store is None:
        return writer.start()
    previous = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, STATE_STORES[state_store])
    try:
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, previous)


def run_until_drained(
    spark: SparkSession,
    changes_path: str,
    warehouse: Warehouse,
    checkpoint_name: str = "order_changes",
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    state_store: str | None = None,
) -> None:
    """Process every change file present now, then rewrite the orders once; raises if the stream fails.

    The orders are also rewritten when no file is new, since an earlier call may
    have stopped after its last file.
    """
    query = start_order_changes_merge(
        spark,
        changes_path,
        warehouse,
        checkpoint_name,
        max_files_per_trigger=max_files_per_trigger,
        state_store=state_store,
        rewrite_orders=False,
    )
    query.awaitTermination()
    if warehouse.exists(layers.LATEST_ORDER_CHANGES):
        layers.apply_stored_changes(warehouse, table)
