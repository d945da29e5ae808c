"""Named jobs over a folder of raw marketplace exports.

Every function takes ``(spark, source_dir)`` (plus optional parameters) and
returns a DataFrame. ``source_dir`` holds one Parquet export per raw table
(``customers``, ``categories``, ``products``, ``sellers``, ``shop_orders``,
``order_lines``, ``payments``, ``order_changes``). Report jobs are lazy; jobs
that store tables write them into :func:`default_warehouse` and return the
stored rows read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import  explore, joins, merge, revenue
from basketry.operators.silver import SILVER_BUILDERS
from basketry.plans import layers
from basketry.session import warehouse_root
from basketry.sources import raw
from basketry.sources.warehouse import Warehouse
from basketry.streaming import change_log
from basketry.streaming import order_changes as change_stream


def default_warehouse(spark: SparkSession, source_dir: str, run: str | None = None) -> Warehouse:
    """The warehouse for jobs over ``source_dir``, under the session's warehouse root.

    One warehouse per source folder and ``run`` name. Each named job below
    stores its tables under its own name, so a rerun of a job over the same
    exports replaces that job's tables and jobs never overwrite each other's.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    name = f"basketry_{digest}" + (f"_{run}" if run else "")
    return Warehouse(spark, f"{warehouse_root(spark)}/{name}", database=name)


def _raw(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    return raw.read_raw_table(spark, source_dir, entity)


# --- layers and stored tables -------------------------------------------------


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.bronze_ingest(spark, source_dir, default_warehouse(spark, source_dir, "bronze_ingest"))


def silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.silver_build(spark, source_dir, default_warehouse(spark, source_dir, "silver_build"))


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.full_refresh(spark, source_dir, default_warehouse(spark, source_dir, "full_refresh"))


def stored_table_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full refresh and list the tables it left in the catalog, by layer."""
    warehouse = default_warehouse(spark, source_dir, "stored_table_list")
    layers.full_refresh(spark, source_dir, warehouse)
    return layers.stored_tables(warehouse)


def _stored_silver(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    warehouse = default_warehouse(spark, source_dir, schemas.silver_name(entity))
    layers.land_bronze(spark, source_dir, warehouse, entities=[entity])
    layers.build_silver(warehouse, entities=[entity])
    return warehouse.read(schemas.silver_name(entity))


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "customers")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "orders")


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "order_items")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "products")


def silver_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "payments")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "categories")


def silver_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "sellers")


def gold_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = default_warehouse(spark, source_dir, layers.GOLD_CATEGORY_REVENUE)
    result = revenue.revenue_by_category(
        _raw(spark, source_dir, "order_items"),
        _raw(spark, source_dir, "products"),
        _raw(spark, source_dir, "categories"),
        measure_name="revenue",
    )
    warehouse.write(result, layers.GOLD_CATEGORY_REVENUE)
    return warehouse.read(layers.GOLD_CATEGORY_REVENUE)


def gold_customer_orders_details(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = default_warehouse(spark, source_dir, layers.GOLD_CUSTOMER_ORDERS_DETAILS)
    result = joins.order_snowflake(
        _raw(spark, source_dir, "customers"),
        _raw(spark, source_dir, "orders"),
        _raw(spark, source_dir, "order_items"),
        _raw(spark, source_dir, "products"),
        _raw(spark, source_dir, "categories"),
    )
    warehouse.write(result, layers.GOLD_CUSTOMER_ORDERS_DETAILS)
    return warehouse.read(layers.GOLD_CUSTOMER_ORDERS_DETAILS)


# --- exploration ----------------------------------------------------------------


def customer_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.project_columns(_raw(spark, source_dir, "customers"), "name", "city", "state")


def customers_in_state(spark: SparkSession, source_dir: str, state: str = explore.DEFAULT_STATE) -> DataFrame:
    return explore.customers_in_state(_raw(spark, source_dir, "customers"), state)


def customer_cities_in_state(spark: SparkSession, source_dir: str, state: str = explore.DEFAULT_STATE) -> DataFrame:
    return explore.customer_cities_in_state(_raw(spark, source_dir, "customers"), state)


def customer_state_label(spark: SparkSession, source_dir: str, state: str = explore.DEFAULT_STATE) -> DataFrame:
    return explore.customer_state_label(_raw(spark, source_dir, "customers"), state)


def orders_on_date(spark: SparkSession, source_dir: str, date: dt.date | str = dt.date(2025, 12, 24)) -> DataFrame:
    return explore.orders_on_date(_raw(spark, source_dir, "orders"), date)


def distinct_order_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.distinct_values(_raw(spark, source_dir, "orders"), "order_status")


def distinct_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.distinct_values(_raw(spark, source_dir, "payments"), "payment_method")


def distinct_payment_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.distinct_values(_raw(spark, source_dir, "payments"), "payment_status")


# --- joins ----------------------------------------------------------------------


def lines_with_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.lines_with_product(_raw(spark, source_dir, "order_items"), _raw(spark, source_dir, "products"))


def orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.orphan_lines(_raw(spark, source_dir, "order_items"), _raw(spark, source_dir, "products"))


def lines_with_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.lines_with_category(
        _raw(spark, source_dir, "order_items"), _raw(spark, source_dir, "products"), _raw(spark, source_dir, "categories")
    )


def lines_with_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.lines_with_order(
        _raw(spark, source_dir, "order_items"),
        _raw(spark, source_dir, "products"),
        _raw(spark, source_dir, "categories"),
        _raw(spark, source_dir, "orders"),
    )


def lines_with_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.lines_with_customer(
        _raw(spark, source_dir, "order_items"),
        _raw(spark, source_dir, "products"),
        _raw(spark, source_dir, "categories"),
        _raw(spark, source_dir, "orders"),
        _raw(spark, source_dir, "customers"),
    )


def orders_with_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.orders_with_lines(_raw(spark, source_dir, "orders"), _raw(spark, source_dir, "order_items"))


def customer_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.customer_order_lines(
        _raw(spark, source_dir, "customers"), _raw(spark, source_dir, "orders"), _raw(spark, source_dir, "order_items")
    )


def lines_with_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.lines_with_seller(
        _raw(spark, source_dir, "order_items"), _raw(spark, source_dir, "products"), _raw(spark, source_dir, "sellers")
    )


# --- reports --------------------------------------------------------------------


def orders_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.orders_by_status(_raw(spark, source_dir, "orders"))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_by_category(
        _raw(spark, source_dir, "order_items"), _raw(spark, source_dir, "products"), _raw(spark, source_dir, "categories")
    )


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_by_customer(
        _raw(spark, source_dir, "customers"), _raw(spark, source_dir, "orders"), _raw(spark, source_dir, "order_items")
    )


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_by_month(_raw(spark, source_dir, "orders"), _raw(spark, source_dir, "order_items"))


def delivered_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.delivered_revenue_by_month(_raw(spark, source_dir, "orders"), _raw(spark, source_dir, "order_items"))


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_by_product(_raw(spark, source_dir, "order_items"), _raw(spark, source_dir, "products"))


def revenue_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_by_seller(
        _raw(spark, source_dir, "order_items"), _raw(spark, source_dir, "products"), _raw(spark, source_dir, "sellers")
    )


def payments_by_method(spark: SparkSession, source_dir: str, status: str = schemas.PAYMENT_SUCCESS) -> DataFrame:
    return revenue.payments_by_method(_raw(spark, source_dir, "payments"), status)


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.order_status_summary(_raw(spark, source_dir, "orders"))


def orders_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.orders_per_customer(_raw(spark, source_dir, "orders"))


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.average_order_value(_raw(spark, source_dir, "orders"), _raw(spark, source_dir, "order_items"))


def delivered_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.delivered_revenue(_raw(spark, source_dir, "orders"), _raw(spark, source_dir, "order_items"))


def cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.cancellation_rate(_raw(spark, source_dir, "orders"))


def units_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.units_by_product(_raw(spark, source_dir, "order_items"), _raw(spark, source_dir, "products"))


def customer_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.customer_revenue_rank(
        _raw(spark, source_dir, "customers"), _raw(spark, source_dir, "orders"), _raw(spark, source_dir, "order_items")
    )


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.monthly_revenue_growth(_raw(spark, source_dir, "orders"), _raw(spark, source_dir, "order_items"))


def product_rank_in_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.product_rank_in_category(
        _raw(spark, source_dir, "order_items"), _raw(spark, source_dir, "products"), _raw(spark, source_dir, "categories")
    )


def top_products_in_category(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return revenue.top_products_in_category(
        _raw(spark, source_dir, "order_items"), _raw(spark, source_dir, "products"), _raw(spark, source_dir, "categories"), k
    )


def category_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.category_month_revenue(
        _raw(spark, source_dir, "order_items"),
        _raw(spark, source_dir, "products"),
        _raw(spark, source_dir, "categories"),
        _raw(spark, source_dir, "orders"),
    )


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.order_payment_reconciliation(
        _raw(spark, source_dir, "orders"), _raw(spark, source_dir, "order_items"), _raw(spark, source_dir, "payments")
    )


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.approx_distinct_buyers_by_month(_raw(spark, source_dir, "orders"))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.approx_order_value_quantiles(_raw(spark, source_dir, "orders"), _raw(spark, source_dir, "order_items"))


# --- data quality ---------------------------------------------------------------


def quality_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {entity: _raw(spark, source_dir, entity) for entity in schemas.ENTITY_ORDER}
    return layers.split_by_quality(default_warehouse(spark, source_dir, "quality_quarantine"), tables)


# --- incremental load -----------------------------------------------------------


def latest_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return merge.latest_order_date(_raw(spark, source_dir, "orders"))


def max_order_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return merge.max_order_id(_raw(spark, source_dir, "orders"))


def assign_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return merge.assign_order_ids(raw.read_order_changes(spark, source_dir), _raw(spark, source_dir, "orders"))


def prepare_order_batch(spark: SparkSession, source_dir: str, days: int = 3) -> DataFrame:
    return merge.prepare_order_batch(raw.read_order_changes(spark, source_dir), _raw(spark, source_dir, "orders"), days)


def merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the keyed changes and store the merged orders."""
    warehouse = default_warehouse(spark, source_dir, "merge_upsert")
    name = "merged_orders"
    merged = merge.merge_upsert(_raw(spark, source_dir, "orders"), raw.read_order_changes(spark, source_dir))
    warehouse.write(merged, name)
    return warehouse.read(name)


def merge_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return merge.merge_audit(_raw(spark, source_dir, "orders"), raw.read_order_changes(spark, source_dir))


def incremental_order_merge(spark: SparkSession, source_dir: str, run: str = "incremental_order_merge") -> DataFrame:
    """Rebuild silver orders from the raw orders, then merge the change feed into it."""
    warehouse = default_warehouse(spark, source_dir, run)
    layers.land_bronze(spark, source_dir, warehouse, entities=["orders"])
    layers.build_silver(warehouse, entities=["orders"])
    layers.merge_order_changes(warehouse, raw.read_order_changes(spark, source_dir), afresh=True)
    return warehouse.read(schemas.silver_name("orders"))


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every version of each order, from the raw orders and the change feed."""
    warehouse = default_warehouse(spark, source_dir, "order_history")
    layers.land_bronze(spark, source_dir, warehouse, entities=["orders"])
    layers.extend_order_history(warehouse, raw.read_order_changes(spark, source_dir), afresh=True)
    return warehouse.read(layers.ORDER_HISTORY)


def gold_details_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the gold order details, merge the change feed, then renew the orders it touched."""
    warehouse = default_warehouse(spark, source_dir, "gold_details_refresh")
    entities = ["customers", "categories", "products", "orders", "order_items"]
    layers.land_bronze(spark, source_dir, warehouse, entities=entities)
    layers.build_silver(warehouse, entities=entities)
    details = layers.gold_frames(warehouse)[layers.GOLD_CUSTOMER_ORDERS_DETAILS]
    warehouse.write(details, layers.GOLD_CUSTOMER_ORDERS_DETAILS)
    layers.merge_order_changes(warehouse, raw.read_order_changes(spark, source_dir), afresh=True)
    layers.refresh_gold_details(warehouse)
    return warehouse.read(layers.GOLD_CUSTOMER_ORDERS_DETAILS)


def payment_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment with the status that its order had then."""
    history = merge.order_history(_raw(spark, source_dir, "orders"), raw.read_order_changes(spark, source_dir))
    return merge.payment_order_status(_raw(spark, source_dir, "payments"), history)


def latest_payments(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    return explore.latest_payments(_raw(spark, source_dir, "payments"), n)


def revenue_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    entities = ("customers", "orders", "order_items", "products", "categories")
    return revenue.revenue_by_level(*(_raw(spark, source_dir, e) for e in entities))


def customer_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.customer_revenue_share(*(_raw(spark, source_dir, e) for e in ("customers", "orders", "order_items")))


def delivered_revenue_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the monthly revenue of delivered orders, merge the change feed and bring the revenue up to date."""
    warehouse = default_warehouse(spark, source_dir, "delivered_revenue_refresh")
    layers.land_bronze(spark, source_dir, warehouse, entities=["orders", "order_items"])
    layers.build_silver(warehouse, entities=["orders", "order_items"])
    layers.store_delivered_revenue(warehouse)
    layers.merge_order_changes(warehouse, raw.read_order_changes(spark, source_dir), afresh=True)
    layers.refresh_delivered_revenue(warehouse)
    return revenue.compare_month_sums(warehouse.read(layers.LANDED_DELIVERED_REVENUE), warehouse.read(layers.DELIVERED_REVENUE))


def daily_order_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in the change feed day by day; every new order with the id it got.

    The run is named after its input files, so a call after a stopped one keeps the ids
    already stored, and a changed export starts afresh.
    """
    stem, _ = schemas.RAW_TABLES["orders"]
    version = _input_version(spark, raw.raw_path(source_dir, stem), raw.raw_path(source_dir, schemas.ORDER_CHANGES_STEM))
    warehouse = default_warehouse(spark, source_dir, f"daily_order_intake_{version}")
    if not warehouse.exists(schemas.bronze_name("orders")):
        layers.land_bronze(spark, source_dir, warehouse, entities=["orders"])
    taken = layers.take_in_by_day(warehouse, raw.read_order_changes(spark, source_dir))
    return taken.select("batch_date", "change_id", "order_id", "customer_id", "order_date", "order_status")


def orders_from_id(spark: SparkSession, source_dir: str, min_id: int | None = None) -> DataFrame:
    """Merged silver orders whose id is at least ``min_id``: the rows a merge added.

    By default ``min_id`` is one above the largest raw order id, so the result
    is every order the change-feed merge inserted.
    """
    merged = incremental_order_merge(spark, source_dir, run="orders_from_id")
    if min_id is not None:
        return explore.orders_from_id(merged, min_id)
    mark = merge.max_order_id(_raw(spark, source_dir, "orders"))
    return (
        merged.crossJoin(F.broadcast(mark))
        .where(F.col("max_order_id").isNull() | (F.col("order_id") > F.col("max_order_id")))
        .drop("max_order_id")
    )


def order_changes_stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the change feed into silver orders until it is drained.

    The run is named after its input files. A call that follows a stopped one goes on
    from its checkpoint, a call after a finished one finds nothing left to do, and a
    changed export starts afresh from its own orders.
    """
    changes = raw.raw_path(source_dir, schemas.ORDER_CHANGES_STEM)
    stem, _ = schemas.RAW_TABLES["orders"]
    run = f"stream_{_input_version(spark, raw.raw_path(source_dir, stem), changes)}"
    warehouse = default_warehouse(spark, source_dir, run=run)
    if not warehouse.exists(schemas.silver_name("orders")):
        layers.land_bronze(spark, source_dir, warehouse, entities=["orders"])
        layers.build_silver(warehouse, entities=["orders"])
    change_stream.run_until_drained(spark, changes, warehouse, checkpoint_name=f"{warehouse.database}_{run}")
    return warehouse.read(schemas.silver_name("orders"))


def _streamed_changes(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """The distinct changes of the feed, read as a stream that goes on where a stopped call ended."""
    changes = raw.raw_path(source_dir, schemas.ORDER_CHANGES_STEM)
    warehouse = default_warehouse(spark, source_dir, f"{job}_{_input_version(spark, changes)}")
    return change_log.drain_changes(spark, changes, warehouse, checkpoint_name=warehouse.database)


def status_changes_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order changes per hour and new status, from the streamed feed."""
    return merge.status_changes_by_hour(_streamed_changes(spark, source_dir, "status_changes_by_hour"))


def stalled_orders(spark: SparkSession, source_dir: str, days: int = 3) -> DataFrame:
    """Open orders that the streamed feed left without a change for days."""
    changes = _streamed_changes(spark, source_dir, "stalled_orders")
    return merge.stalled_orders(merge.order_history(_raw(spark, source_dir, "orders"), changes), days)


def _input_version(spark: SparkSession, *paths: str) -> str:
    """A short name for the files under ``paths`` as they are now: their names, sizes and times."""
    about = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    files = [tuple(map(str, row)) for path in paths for row in spark.read.parquet(path).select(*about).distinct().collect()]
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()[:12]
