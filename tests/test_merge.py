"""Key assignment, latest change per key, upsert and the restart-safe stored merge."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import made_up
import oracle
from basketry import schemas
from basketry.operators import merge, revenue
from basketry.operators.silver import silver_orders
from basketry.plans import layers
from basketry.sources import raw
from basketry.sources.warehouse import Warehouse


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_updates_inserts_and_overwrites_with_null(spark):
    target = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "n")], "order_id bigint, order_status string"
    )
    source = spark.createDataFrame([(2, "B"), (4, "d"), (3, None)], "order_id bigint, order_status string")
    merged = merge.upsert(target, source)
    assert _sorted(merged) == _sorted(
        spark.createDataFrame(
            [(1, "a"), (2, "B"), (2, "B"), (3, None), (4, "d"), (None, "n")], "order_id bigint, order_status string"
        )
    )
    # applying the same source again changes nothing
    assert _sorted(merge.upsert(merged, source)) == _sorted(merged)


def test_latest_change_breaks_time_ties_by_change_id(spark):
    t = dt.datetime(2026, 1, 1)
    changes = spark.createDataFrame(
        [(1, 5, "x", t), (2, 5, "y", t), (3, 6, "z", t), (4, 6, "old", t - dt.timedelta(days=9))],
        "change_id bigint, order_id bigint, order_status string, changed_at timestamp_ntz",
    )
    latest = {r.order_id: r.order_status for r in merge.latest_per_key(changes).collect()}
    assert latest == {5: "y", 6: "z"}


@pytest.mark.parametrize("partitions", [1, 4, 7])
def test_assigned_ids_are_consecutive_and_repeatable(spark, partitions):
    batch = spark.range(0, 500).select((F.col("id") * 7 % 1000 + 10).alias("change_id")).repartition(partitions)
    target = spark.createDataFrame([(41,), (3,)], "order_id bigint")
    got = sorted((r.change_id, r.order_id) for r in merge.assign_ids(batch, target).collect())
    assert [order_id for _, order_id in got] == list(range(42, 542))


def test_ids_start_at_one_for_an_empty_target(spark):
    batch = spark.createDataFrame([(5,), (3,)], "change_id bigint")
    target = spark.createDataFrame([], "order_id bigint")
    assert sorted((r.change_id, r.order_id) for r in merge.assign_ids(batch, target).collect()) == [(3, 1), (5, 2)]


def test_prepare_batch_derives_completed_flag_from_status(spark, tmp_path):
    src = made_up.write_tables(spark, tmp_path)
    batch = merge.prepare_order_batch(raw.read_order_changes(spark, src), raw.read_raw_table(spark, src, "orders"), 3)
    rows = {r.order_status: r for r in batch.collect()}
    assert rows["Pending"].is_completed == 0 and rows["Delivered"].is_completed == 1
    assert {r.order_date for r in batch.collect()} == {dt.date(2026, 5, 4)}
    assert sorted(r.order_id for r in batch.collect()) == [20, 21]


def _merged_expected(src):
    names, rows = oracle.duckdb_rows(src, oracle.expected_sql("incremental_order_merge"))
    return oracle.normalize(rows)


def test_merge_audit_counts(spark, tmp_path):
    src = made_up.write_tables(spark, tmp_path)
    audit = merge.merge_audit(raw.read_raw_table(spark, src, "orders"), raw.read_order_changes(spark, src)).first()
    # keyed survivors: 12 (two rows), 10, 13 and the new 500; keyless 902 and 905 get 20 and 21
    assert audit.rows_before == 11
    assert audit.rows_updated == 4
    assert audit.rows_inserted == 3
    assert audit.rows_after == 14
    assert (audit.new_id_min, audit.new_id_max) == (20, 21)


def test_silver_orders_of_merge_use_exact_status(spark):
    rows = spark.createDataFrame([(1, 1, None, "Delivered "), (2, 1, dt.date(2026, 1, 2), "Delivered")], schemas.ORDERS)
    assert [r.is_completed for r in silver_orders(rows).collect()] == [0, 1]


def _new_order(spark, change_id, customer_id, day=1):
    row = (change_id, None, customer_id, dt.date(2026, 1, 1), "Pending", dt.datetime(2026, 1, day))
    return spark.createDataFrame([row], schemas.ORDER_CHANGES)


def test_a_new_order_keeps_its_id_when_lower_changes_follow(spark, warehouse):
    warehouse.write(spark.createDataFrame([(7, 1, dt.date(2026, 1, 1), "Pending")], schemas.ORDERS), "bronze_orders")

    def owners(stored):
        return {r.order_id: r.customer_id for r in stored.read("silver_orders").collect()}

    layers.merge_order_changes(warehouse, _new_order(spark, 5, 500))
    assert owners(warehouse) == {7: 1, 8: 500}
    layers.merge_order_changes(warehouse, _new_order(spark, 3, 300))
    assert owners(warehouse) == {7: 1, 8: 500, 9: 300}
    # another process that numbers a feed and stops before it merges
    restarted = Warehouse(spark, warehouse.location, warehouse.database)
    layers.number_new_orders(restarted, _new_order(spark, 1, 100))
    restarted = Warehouse(spark, warehouse.location, warehouse.database)
    layers.merge_order_changes(restarted, _new_order(spark, 0, 50).union(_new_order(spark, 1, 100)).union(_new_order(spark, 5, 500)))
    assert owners(restarted) == {7: 1, 8: 500, 9: 300, 10: 100, 11: 50}


def test_days_taken_in_again_change_nothing(spark, warehouse):
    warehouse.write(spark.createDataFrame([(7, 1, dt.date(2026, 1, 1), "Pending")], schemas.ORDERS), "bronze_orders")
    feed = _new_order(spark, 5, 500, day=1).union(_new_order(spark, 3, 300, day=2)).union(_new_order(spark, 4, 400, day=1))
    expected = {(4, 8, dt.date(2026, 1, 1)), (5, 9, dt.date(2026, 1, 1)), (3, 10, dt.date(2026, 1, 2))}
    for days in (feed.where("change_id > 3"), feed, feed):
        layers.take_in_by_day(warehouse, days)
    assert {(r.change_id, r.order_id, r.batch_date) for r in warehouse.read("new_orders").collect()} == expected
    assert {r.order_id for r in warehouse.read("silver_orders").collect()} == {7, 8, 9, 10}


def test_delivered_revenue_refreshed_after_each_feed_equals_a_full_count(spark, tmp_path, warehouse):
    src = made_up.write_tables(spark, tmp_path / "src")
    layers.land_bronze(spark, src, warehouse, entities=["orders", "order_items"])
    layers.build_silver(warehouse, entities=["orders", "order_items"])
    layers.store_delivered_revenue(warehouse)
    changes = raw.read_order_changes(spark, src)
    for part in (2, 0, 0, 1):
        layers.merge_order_changes(warehouse, changes.where(F.col("change_id") % 3 == part))
        layers.refresh_delivered_revenue(warehouse)
        whole = revenue.delivered_month_sums(warehouse.read("silver_orders"), warehouse.read("silver_order_items"))
        assert oracle.normalize(warehouse.read("delivered_revenue").collect()) == oracle.normalize(whole.collect())


def test_an_older_change_in_a_later_feed_changes_nothing(spark, warehouse):
    orders = spark.createDataFrame([(7, 1, dt.date(2026, 1, 1), "Pending")], schemas.ORDERS)
    warehouse.write(orders, "bronze_orders")

    def feed(change_id, day, status):
        row = (change_id, 7, 1, dt.date(2026, 1, 1), status, dt.datetime(2026, 1, day))
        return spark.createDataFrame([row], schemas.ORDER_CHANGES)

    layers.merge_order_changes(warehouse, feed(1, 5, "Delivered"))
    layers.merge_order_changes(warehouse, feed(2, 3, "Preparing"))
    assert [r.order_status for r in warehouse.read("silver_orders").collect()] == ["Delivered"]
