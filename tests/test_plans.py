"""Plans: filters reach the Parquet scan, scans read only needed columns, no Python runs per row."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from basketry.operators import joins
from basketry.plans import queries as Q
from basketry.sources.warehouse import Warehouse


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_state_filter_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(Q.customers_in_state(spark, sf001))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,Delhi)]" in plan


def test_date_filter_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(Q.orders_on_date(spark, sf001))
    assert "EqualTo(order_date,2025-12-24)" in plan


def test_category_revenue_reads_only_needed_columns(spark, sf001):
    plan = _plan(Q.revenue_by_category(spark, sf001))
    assert "ReadSchema: struct<order_id" not in plan
    assert "ReadSchema: struct<product_id:bigint,quantity:int,price_at_purchase:decimal(12,2)>" in plan
    assert "ReadSchema: struct<product_id:bigint,category_id:bigint>" in plan


def test_revenue_reports_aggregate_lines_before_any_join(spark, sf001):
    plan = _plan(Q.revenue_by_customer(spark, sf001))
    # the order lines are partially aggregated right after their scan
    lines_scan = plan.index("order_lines.parquet")
    first_join = plan.find("Join", lines_scan)
    partial = plan.find("HashAggregate", lines_scan)
    assert partial != -1 and (first_join == -1 or partial < first_join)


@pytest.mark.parametrize("name", ["lines_with_customer", "lines_with_seller", "orphan_lines", "customer_order_lines"])
def test_large_dimensions_use_a_merge_join_with_the_same_rows(spark, sf001, name):
    import oracle

    spark.conf.set("basketry.broadcast.maxRows", "0")
    try:
        df = getattr(Q, name)(spark, sf001)
        assert "SortMergeJoin" in _plan(df)
        problem = oracle.diff(df, sf001, oracle.expected_sql(name))
        assert problem is None, problem
    finally:
        spark.conf.unset("basketry.broadcast.maxRows")


def test_small_dimensions_are_the_broadcast_side(spark, sf001):
    plan = _plan(Q.lines_with_category(spark, sf001))
    # every broadcast hash join builds on its right side: the dimension, never the order lines
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "Inner" in line]
    assert joins and all("BuildRight" in line for line in joins)


def test_long_lists_count_as_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT", 1_000)
    lists = spark.range(10).withColumn("similar", F.transform(F.sequence(F.lit(1), F.lit(100)), lambda x: F.struct(x.alias("product_id"))))
    assert joins.fits_broadcast(lists.select("id"), 10)
    assert not joins.fits_broadcast(lists, 10)


def _inputs(plan: str, node: str) -> list[str]:
    return re.findall(rf"\) {node}\nInput[^\n]*", plan)


def test_subtotals_come_from_sums_and_not_from_orders(spark, sf001):
    repeated = _inputs(_plan(Q.revenue_by_level(spark, sf001)), "Expand")
    assert repeated and not any("order_id" in columns for columns in repeated)


def test_a_refresh_of_gold_details_shuffles_no_names(spark, sf001, monkeypatch):
    plans = []
    write = Warehouse.write

    def explained(warehouse, df, name, *args):
        if name == "gold_customer_orders_details":
            plans.append(_plan(df))
        return write(warehouse, df, name, *args)

    monkeypatch.setattr(Warehouse, "write", explained)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        Q.gold_details_refresh(spark, sf001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 2
    for plan in plans:
        moved = _inputs(plan, "Exchange")
        assert moved and not any("product_name" in columns for columns in moved)
