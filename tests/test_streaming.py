"""The streaming merge: several micro-batches, late and replayed changes, and a restart."""

from pyspark.sql import functions as F

import made_up
import oracle
from basketry import schemas
from basketry.plans import layers
from basketry.streaming import change_log


def _setup(spark, tmp_path, warehouse):
    src = made_up.write_tables(spark, tmp_path / "src")
    layers.land_bronze(spark, src, warehouse, entities=["orders"])
    layers.build_silver(warehouse, entities=["orders"])
    names, rows = oracle.duckdb_rows(src, oracle.expected_sql("incremental_order_merge"))
    return oracle.normalize(rows)


def _write_feed(spark, folder, rows):
    # a landing folder: each delivery adds files next to the earlier ones
    spark.createDataFrame(rows, schemas.ORDER_CHANGES).coalesce(1).write.mode("append").parquet(str(folder))


def test_the_change_log_keeps_each_change_once_across_files_and_restarts(spark, tmp_path, warehouse):
    changes = spark.createDataFrame(made_up.ORDER_CHANGES, schemas.ORDER_CHANGES)
    folder = tmp_path / "feed"
    folder.mkdir()
    assert change_log.drain_changes(spark, str(folder), warehouse, "log").collect() == []
    for part in (2, 0, 1, 0):  # the last part is a replay
        changes.where(F.col("change_id") % 3 == part).coalesce(1).write.mode("append").parquet(str(folder))
        log = change_log.drain_changes(spark, str(folder), warehouse, "log", max_files_per_trigger=1)
    assert sorted(map(tuple, log.collect()), key=str) == sorted(set(made_up.ORDER_CHANGES), key=str)
