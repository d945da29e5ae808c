"""Customer and basket reports, order history and quarantine, on rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D
from types import SimpleNamespace

import pytest

import made_up
from basketry import schemas
from basketry.plans import layers
from basketry.session import checkpoint_root
from basketry.sources import raw


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _orders(spark):
    day = dt.date
    rows = [
        (1, 10, day(2025, 1, 5), "Delivered"),
        (1, 10, day(2025, 1, 5), "Delivered"),  # a repeated row
        (2, 10, day(2025, 3, 1), None),
        (3, 11, day(2025, 1, 31), "Cancelled"),
        (4, 12, None, "Pending"),
        (5, None, day(2025, 2, 2), "Pending"),
    ]
    return spark.createDataFrame(rows, schemas.ORDERS)


def _items(spark):
    rows = [(1, 7, 2, D("1.50")), (1, 8, 1, D("4.00")), (1, 8, 1, D("4.00")), (2, 7, 1, D("1.50")), (3, 8, None, D("1.00")), (4, None, 3, D("2.00"))]
    return spark.createDataFrame(rows, schemas.ORDER_ITEMS)


def test_a_repeated_feed_adds_no_version_and_changes_no_detail(spark, tmp_path, warehouse):
    src = made_up.write_tables(spark, tmp_path / "src")
    changes = raw.read_order_changes(spark, src)
    layers.full_refresh(spark, src, warehouse)
    versions = layers.extend_order_history(warehouse, changes)
    assert layers.extend_order_history(warehouse, changes) == versions
    layers.refresh_gold_details(warehouse)
    details = sorted(map(str, warehouse.read(layers.GOLD_CUSTOMER_ORDERS_DETAILS).collect()))
    layers.merge_order_changes(warehouse, changes)
    layers.refresh_gold_details(warehouse)
    assert sorted(map(str, warehouse.read(layers.GOLD_CUSTOMER_ORDERS_DETAILS).collect())) == details


def test_a_cluster_needs_a_shared_checkpoint_folder():
    settings = {"spark.sql.warehouse.dir": "file:/somewhere/spark-warehouse"}
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
