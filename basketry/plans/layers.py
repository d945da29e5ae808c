"""The order job's stored layers: bronze, silver, gold and the change-feed merge.

Each step reads its inputs from the warehouse (or the raw folder, for bronze)
and replaces its outputs, so rerunning a step, or the whole job after a stop
at any step, ends in the same tables. Steps run in dependency order: silver
reads only bronze, gold and checks read only silver.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas
from basketry.operators import joins, merge, quality, revenue
from basketry.operators.silver import SILVER_BUILDERS
from basketry.session import materialize
from basketry.sources import raw
from basketry.sources.literal import literal_rows
from basketry.sources.warehouse import Warehouse

GOLD_CATEGORY_REVENUE = "gold_category_revenue"
GOLD_CUSTOMER_ORDERS_DETAILS = "gold_customer_orders_details"
LATEST_ORDER_CHANGES = "latest_order_changes"
NEW_ORDERS = "new_orders"
LANDED_DELIVERED_REVENUE = "landed_delivered_revenue"
DELIVERED_REVENUE = "delivered_revenue"
SEEN_ORDER_CHANGES = "seen_order_changes"
ORDER_HISTORY = "order_history"


def counts_frame(spark: SparkSession, counts: dict[str, int], layer: str | None = None) -> DataFrame:
    """(layer?, table_name, row_count) rows from counts observed while writing."""
    fields = [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
    if layer is None:
        return literal_rows(spark, list(counts.items()), T.StructType(fields))
    return literal_rows(
        spark,
        [(layer, name, rows) for name, rows in counts.items()],
        T.StructType([T.StructField("layer", T.StringType()), *fields]),
    )


def land_bronze(
    spark: SparkSession, source_dir: str, warehouse: Warehouse, entities=schemas.ENTITY_ORDER, fmt: str = "parquet"
) -> dict[str, int]:
    """Read each raw table (``fmt``: parquet or csv) against its declared schema and store it unchanged.

    Every schema is checked before anything is written. The tables are
    independent, so they are written concurrently. Returns rows per table.
    """
    frames = {schemas.bronze_name(e): raw.read_raw_table(spark, source_dir, e, fmt) for e in entities}
    return warehouse.write_all(frames)


def bronze_ingest(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Land the seven bronze tables; (table_name, row_count) per table."""
    return counts_frame(spark, land_bronze(spark, source_dir, warehouse))


def build_silver(warehouse: Warehouse, entities=schemas.ENTITY_ORDER) -> dict[str, int]:
    """Derive silver tables from the stored bronze tables; returns rows per table."""
    frames = {
        schemas.silver_name(e): SILVER_BUILDERS[e](warehouse.read(schemas.bronze_name(e))) for e in entities
    }
    return warehouse.write_all(frames)


def silver_build(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Land bronze, then build the seven silver tables; (table_name, row_count)."""
    land_bronze(spark, source_dir, warehouse)
    return counts_frame(spark, build_silver(warehouse))


@dataclass
class Silver:
    """The stored silver tables of one warehouse."""

    warehouse: Warehouse

    def __getattr__(self, entity: str) -> DataFrame:
        if entity.startswith("_") or entity not in schemas.RAW_TABLES:
            raise AttributeError(entity)
        return self.warehouse.read(schemas.silver_name(entity))


def quality_checks(warehouse: Warehouse) -> DataFrame:
    """The nine data quality counts over stored silver tables (never raises on findings)."""
    s = Silver(warehouse)
    items = s.order_items.drop("line_total")
    return quality.quality_audit(
        s.customers, s.categories, s.products, s.sellers, s.orders.select(*schemas.ORDERS.fieldNames()), items, s.payments
    )


def gold_frames(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The two gold tables, computed from silver."""
    s = Silver(warehouse)
    return {
        GOLD_CATEGORY_REVENUE: revenue.revenue_by_category(
            s.order_items, s.products, s.categories, measure_name="revenue"
        ),
        GOLD_CUSTOMER_ORDERS_DETAILS: joins.order_snowflake(
            s.customers, s.orders, s.order_items, s.products, s.categories
        ),
    }


def number_new_orders(warehouse: Warehouse, changes: DataFrame, batch_date: dt.date | None = None) -> DataFrame:
    """Give new orders their ids for good; every new order stored so far, with the id it got.

    New orders are changes without an order_id. Those not stored yet are numbered in
    ``change_id`` order above all landed orders and all ids given before, and stored with
    ``batch_date`` before anything uses the ids. So no id ever changes its order, however
    often and in which order feeds arrive.
    """
    fresh = merge.keyless_changes(changes)
    floor = warehouse.read(schemas.bronze_name("orders")).agg(F.max("order_id").alias("highest"))
    if warehouse.exists(NEW_ORDERS):
        stored = warehouse.read(NEW_ORDERS)
        fresh = materialize(fresh.join(stored.select("change_id"), "change_id", "left_anti"))
        if fresh.isEmpty():
            return stored
        floor = floor.union(stored.agg(F.max("order_id")))
    floor = floor.agg(F.coalesce(F.max("highest"), F.lit(0)).cast("bigint").alias("highest"))
    numbered = merge.assign_ids(fresh, fresh, floor=floor).select(F.lit(batch_date).cast("date").alias("batch_date"), *merge.CHANGE_COLUMNS)
    if warehouse.exists(NEW_ORDERS):
        numbered = stored.select(*numbered.columns).unionByName(numbered)
    warehouse.write(numbered, NEW_ORDERS)
    return warehouse.read(NEW_ORDERS)


def store_changes(warehouse: Warehouse, changes: DataFrame, afresh: bool = False) -> None:
    """Fold the changes into the stored latest change per order; ``afresh`` forgets earlier feeds and their ids."""
    latest = merge.latest_changes(changes)
    if afresh and warehouse.exists(NEW_ORDERS):
        warehouse.write(warehouse.read(NEW_ORDERS).limit(0), NEW_ORDERS)
    if afresh or not warehouse.exists(LATEST_ORDER_CHANGES):
        warehouse.write(latest, LATEST_ORDER_CHANGES)
        return
    known = warehouse.read(LATEST_ORDER_CHANGES).select(*merge.CHANGE_COLUMNS)
    warehouse.write(merge.latest_changes(known.unionByName(latest)), LATEST_ORDER_CHANGES)


def apply_stored_changes(warehouse: Warehouse, table: str | None = None, new_orders: DataFrame | None = None) -> int:
    """Rewrite silver orders as the landed orders with all stored changes applied.

    ``new_orders`` are the stored new orders, if all of them have their ids already.
    """
    landed = warehouse.read(schemas.bronze_name("orders"))
    latest = warehouse.read(LATEST_ORDER_CHANGES)
    if new_orders is None:
        new_orders = number_new_orders(warehouse, latest)
    merged = merge.merge_changes(landed, latest, new_orders)
    return warehouse.write(merged, table or schemas.silver_name("orders"))


def merge_order_changes(warehouse: Warehouse, changes: DataFrame, table: str | None = None, afresh: bool = False) -> int:
    """Upsert a change feed into stored silver orders, restart-safely.

    The latest change of every order is stored, and silver orders are always the
    landed (bronze) orders with those changes applied. So feeds may arrive in parts,
    late or repeatedly, and an older change never overwrites a newer one. New orders
    keep the id that their first merge gave them.
    """
    store_changes(warehouse, changes, afresh)
    return apply_stored_changes(warehouse, table)


def take_in_by_day(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge a change feed into silver orders one day of ``changed_at`` after the other.

    Each day's new orders are stored with their ids before the day is merged, so a day
    taken in again, or after a stop, changes no id. Returns all stored new orders.
    """
    day = F.to_date("changed_at")
    days = [row[0] for row in changes.select(day).distinct().collect()]  # one row a day
    for date in sorted(days):
        of_day = changes.where((F.col("changed_at") >= F.lit(date)) & (F.col("changed_at") < F.lit(date + dt.timedelta(days=1))))
        taken = number_new_orders(warehouse, of_day, date)
        store_changes(warehouse, of_day)
        apply_stored_changes(warehouse, new_orders=taken)
    return warehouse.read(NEW_ORDERS) if days else number_new_orders(warehouse, changes)


def store_delivered_revenue(warehouse: Warehouse) -> None:
    """Store the monthly revenue of the delivered landed orders, as the base of later refreshes."""
    s = Silver(warehouse)
    warehouse.write(revenue.delivered_month_sums(warehouse.read(schemas.bronze_name("orders")), s.order_items), LANDED_DELIVERED_REVENUE)
    warehouse.write(warehouse.read(LANDED_DELIVERED_REVENUE), DELIVERED_REVENUE)


def refresh_delivered_revenue(warehouse: Warehouse) -> int:
    """Bring the stored monthly revenue of delivered orders up to date with the merged orders.

    Only lines of orders that a stored change touches are read. What these orders gave when
    they landed is taken out of the landed revenue, and what they give now is added. This
    never builds on an earlier refresh, so repeating one changes nothing.
    """
    s = Silver(warehouse)
    landed = warehouse.read(schemas.bronze_name("orders"))
    changed = warehouse.read(LATEST_ORDER_CHANGES).where("order_id is not null").select("order_id")
    touched = joins.broadcast_if_small(materialize(changed.union(warehouse.read(NEW_ORDERS).select("order_id")).distinct()))
    lines = materialize(s.order_items.join(touched, "order_id", "left_semi").select("order_id", "line_total"))
    then = revenue.delivered_month_sums(landed.join(touched, "order_id", "left_semi"), lines)
    now = revenue.delivered_month_sums(s.orders.join(touched, "order_id", "left_semi"), lines)
    return warehouse.write(revenue.adjust_month_sums(warehouse.read(LANDED_DELIVERED_REVENUE), then, now), DELIVERED_REVENUE)


def refresh_gold_details(warehouse: Warehouse) -> int:
    """Bring the stored gold order details up to date with the merged silver orders.

    Only orders that the stored changes touch are joined anew; the rows of all others
    are kept. Refreshing again changes nothing. Returns the rows stored.
    """
    s = Silver(warehouse)
    highest = merge.max_order_id(warehouse.read(schemas.bronze_name("orders")))  # one row
    added = s.orders.crossJoin(F.broadcast(highest)).where("max_order_id is null or order_id > max_order_id")
    changed = warehouse.read(LATEST_ORDER_CHANGES).where("order_id is not null")
    # few beside the stored rows, which then stay where they are
    touched = joins.broadcast_if_small(materialize(changed.select("order_id").union(added.select("order_id")).distinct()))
    renewed = joins.order_snowflake(
        s.customers,
        s.orders.join(touched, "order_id", "left_semi"),
        s.order_items.join(touched, "order_id", "left_semi"),
        s.products,
        s.categories,
    )
    details = warehouse.read(GOLD_CUSTOMER_ORDERS_DETAILS)
    kept = details.join(touched, "order_id", "left_anti").select(*details.columns)
    return warehouse.write(kept.unionByName(renewed), GOLD_CUSTOMER_ORDERS_DETAILS)


def extend_order_history(warehouse: Warehouse, changes: DataFrame, afresh: bool = False) -> int:
    """Add a change feed to the stored order history; ``afresh`` forgets earlier feeds.

    All changes seen are stored once each, so a repeated feed adds no version.
    """
    if not afresh and warehouse.exists(SEEN_ORDER_CHANGES):
        changes = warehouse.read(SEEN_ORDER_CHANGES).unionByName(changes)
    elif warehouse.exists(NEW_ORDERS):
        warehouse.write(warehouse.read(NEW_ORDERS).limit(0), NEW_ORDERS)
    warehouse.write(merge.distinct_changes(changes), SEEN_ORDER_CHANGES)
    landed, seen = warehouse.read(schemas.bronze_name("orders")), warehouse.read(SEEN_ORDER_CHANGES)
    return warehouse.write(merge.order_history(landed, seen, number_new_orders(warehouse, seen)), ORDER_HISTORY)


def split_by_quality(warehouse: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Store each raw table's accepted and quarantined rows; rows per table and reasons.

    ``accepted_<entity>`` has the table's columns, ``quarantined_<entity>`` also the
    ``reasons``. Every row is in one of the two.
    """
    parts = {}
    for entity, rows in quality.rows_with_reasons(tables).items():
        parts[f"accepted_{entity}"] = rows.where("reasons = ''").drop("reasons")
        parts[f"quarantined_{entity}"] = rows.where("reasons <> ''")
    warehouse.write_all(parts)
    found = []
    for entity in tables:
        name = F.lit(schemas.RAW_TABLES[entity][0]).alias("table_name")
        found.append(warehouse.read(f"accepted_{entity}").select(name, F.lit("").alias("reasons")))
        found.append(warehouse.read(f"quarantined_{entity}").select(name, "reasons"))
    return reduce(DataFrame.unionByName, found).groupBy("table_name", "reasons").agg(F.count(F.lit(1)).alias("row_count"))


QUALITY_FINDINGS = "quality_findings"


def full_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse, fmt: str = "parquet") -> DataFrame:
    """The whole job: bronze, silver, quality checks, gold, then the change-feed merge.

    Gold is built before the merge and is not refreshed by it. The checks'
    counts are stored in ``quality_findings``; they report and never stop the
    run. Returns (layer, table_name, row_count) of the sixteen layer tables.
    """
    bronze = land_bronze(spark, source_dir, warehouse, fmt=fmt)
    silver = build_silver(warehouse)
    gold = warehouse.write_all(gold_frames(warehouse))
    try:
        warehouse.write(quality_checks(warehouse), QUALITY_FINDINGS)
    except Exception:  # the checks only report: the run goes on without their findings
        logging.getLogger(__name__).exception("the quality checks failed")
    silver[schemas.silver_name("orders")] = merge_order_changes(
        warehouse, raw.read_order_changes(spark, source_dir, fmt), afresh=True
    )
    return (
        counts_frame(spark, bronze, "bronze")
        .unionByName(counts_frame(spark, silver, "silver"))
        .unionByName(counts_frame(spark, gold, "gold"))
    )


def stored_tables(warehouse: Warehouse) -> DataFrame:
    """The tables of the three layers that the catalog holds, as (layer, table_name)."""
    names = [name(e) for name in (schemas.bronze_name, schemas.silver_name) for e in schemas.ENTITY_ORDER]
    names += [GOLD_CATEGORY_REVENUE, GOLD_CUSTOMER_ORDERS_DETAILS]
    name = F.col("tableName")
    return warehouse.tables().where(name.isin(names)).select(F.substring_index(name, "_", 1).alias("layer"), name.alias("table_name"))
