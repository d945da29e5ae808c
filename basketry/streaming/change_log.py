"""Take in the order change feed as a stream, each change once.

The stream remembers the ids of all changes it has seen in its state, so replays are left
out however late they come. Each micro-batch writes its new changes to a folder named after
the batch; one that is repeated after a stop replaces its own folder. So a restart neither
loses a change nor keeps it twice, and reports over the log do not depend on how the feed
was split. For long feeds keep the state in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry import schemas
from basketry.session import checkpoint_root
from basketry.sources.warehouse import Warehouse
from basketry.streaming.order_changes import read_change_stream

CHANGE_LOG = "change_log"


def drain_changes(
    spark: SparkSession, changes_path: str, warehouse: Warehouse, checkpoint_name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Add all changes that are there now to the log, and return the whole log."""
    location = warehouse.path(CHANGE_LOG)

    def add(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{location}/batch={epoch_id}")

    stream = read_change_stream(spark, changes_path, max_files_per_trigger).dropDuplicates(["change_id"])
    query = (
        stream.writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{checkpoint_root(spark)}/streams/{checkpoint_name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):  # no change so far
        return spark.createDataFrame([], schemas.ORDER_CHANGES)
    return spark.read.schema(schemas.ORDER_CHANGES).parquet(location).select(*schemas.ORDER_CHANGES.fieldNames())
