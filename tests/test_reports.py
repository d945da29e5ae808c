"""Report semantics on made-up rows, checked against values worked out by hand."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

import made_up
from basketry.operators import revenue
from basketry.plans import queries as Q


@pytest.fixture(scope="module")
def src(spark, tmp_path_factory):
    return made_up.write_tables(spark, tmp_path_factory.mktemp("reports"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_counts_cancelled_orders_but_delivered_revenue_does_not(spark, src):
    # order 11 is Cancelled with 10.00 of lines: in the category total, not in delivered revenue
    by_category = dict(_rows(Q.revenue_by_category(spark, src)))
    # Toys: ids 1 and 4 share the name; lines of products 100, 101 and 104
    # 100: 20 + 10 + NULL + 1 (order 99 does not exist but orders are not consulted) ; 101: 5 + 5 ; 104: 2,500,000,000
    assert by_category["Toys"] == D("2500000041.00")
    assert by_category["Tools"] == D("3.00")
    # order 10 is the only exactly-'Delivered' order with lines: 20 + 5 + 5 + NULL-product line 1
    assert _rows(Q.delivered_revenue(spark, src)) == [(D("31.00"),)]


def test_average_counts_only_orders_with_lines_and_repeated_orders_twice(spark, src):
    # per order: 10 -> 31, 11 -> 10, 12 -> 3 x 2 copies = 6, 14 -> NULL (left out),
    # 15 -> 2,500,000,000 + 0, 16 -> -3, 17 -> NULL + 2 = 2, 18 -> 0, 19 -> 4
    values = [31, 10, 6, 2_500_000_000, -3, 2, 0, 4]
    (avg,) = _rows(Q.average_order_value(spark, src))[0]
    assert avg == pytest.approx(sum(values) / len(values))


def test_cancellation_rate_includes_orders_without_lines(spark, src):
    total, cancelled, rate = _rows(Q.cancellation_rate(spark, src))[0]
    assert (total, cancelled) == (11, 1)  # ' Cancelled' does not count
    assert rate == pytest.approx(100 / 11)


def test_customer_rank_ties_share_and_skip(spark):
    customers = spark.createDataFrame(
        [(i, f"c{i}") for i in range(1, 6)], "customer_id bigint, name string"
    )
    orders = spark.createDataFrame([(i, i) for i in range(1, 6)], "order_id bigint, customer_id bigint")
    items = spark.createDataFrame(
        [(1, 1, 30, D("1.00")), (2, 1, 20, D("1.00")), (3, 1, 20, D("1.00")), (4, 1, 10, D("1.00")), (5, 1, None, D("1.00"))],
        "order_id bigint, product_id bigint, quantity int, price_at_purchase decimal(12,2)",
    )
    ranked = revenue.customer_revenue_rank(customers, orders, items)
    assert [(r.customer_id, r.rank) for r in ranked.collect()] == [(1, 1), (2, 2), (3, 2), (4, 4), (5, 5)]


def test_growth_restarts_each_year_and_skips_missing_months(spark, src):
    rows = {(r.year, r.month): r for r in Q.monthly_revenue_growth(spark, src).collect()}
    assert rows[(2025, 12)].prev_month_revenue is None
    assert rows[(2026, 1)].prev_month_revenue is None  # January starts a new year
    # March is compared with February, the latest earlier month that has lines
    assert rows[(2026, 3)].prev_month_revenue == rows[(2026, 2)].revenue
    # April's previous month (March) has revenue 6 -> growth of April (0) is -100%
    assert rows[(2026, 4)].growth_percentage == pytest.approx(-100.0)
    # May follows April, whose revenue is 0: no growth figure
    assert rows[(2026, 5)].growth_percentage is None
    assert rows[(None, None)].prev_month_revenue is None


def test_two_ids_with_one_name(spark, src):
    by_product = {r.product_id: r.total_revenue for r in Q.revenue_by_product(spark, src).collect()}
    assert by_product[100] == D("31.00") and by_product[101] == D("10.00")
    ranked = {(r.category_name, r.product_name): r for r in Q.product_rank_in_category(spark, src).collect()}
    assert ranked[("Toys", "Widget")].revenue == D("41.00")
    assert ranked[("Toys", None)].rank == 1  # product 104, NULL name, in the other 'Toys' id
    assert ranked[("Toys", "Widget")].rank == 2


def test_top_k_keeps_boundary_ties(spark):
    items = spark.createDataFrame(
        [(1, p, 1, D(v)) for p, v in [(1, "9"), (2, "8"), (3, "7"), (4, "7"), (5, "1")]],
        "order_id bigint, product_id bigint, quantity int, price_at_purchase decimal(12,2)",
    )
    products = spark.createDataFrame(
        [(p, f"p{p}", 1) for p in range(1, 6)], "product_id bigint, product_name string, category_id bigint"
    )
    categories = spark.createDataFrame([(1, "Toys")], "category_id bigint, category_name string")
    top = revenue.top_products_in_category(items, products, categories, k=3)
    assert sorted((r.product_name, r.rank) for r in top.collect()) == [("p1", 1), ("p2", 2), ("p3", 3), ("p4", 3)]


def test_reconciliation_of_payments(spark, src):
    rows = {r.order_id: r for r in Q.order_payment_reconciliation(spark, src).collect()}
    assert rows[10].line_revenue == D("31.00") and rows[10].paid_amount == D("30.00")
    assert rows[10].difference == D("-1.00")
    assert rows[12].line_revenue == D("3.00")  # a repeated order row does not double its lines
    assert rows[13].line_revenue is None and rows[13].difference is None
    assert 99 not in rows


def test_distinct_values_keep_spellings(spark, src):
    methods = {r[0] for r in Q.distinct_payment_methods(spark, src).collect()}
    assert methods == {"UPI", "upi", "Card ", "Card", "Cash", None}


def test_sorted_reports_are_sorted(spark, src):
    months = [(r.order_year, r.order_month) for r in Q.revenue_by_month(spark, src).collect()]
    assert months[0] == (None, None)
    assert months[1:] == sorted(months[1:])
    totals = [r.total_revenue for r in Q.revenue_by_product(spark, src).collect()]
    non_null = [t for t in totals if t is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert totals[len(non_null):] == [None] * (len(totals) - len(non_null))
    counts = [r.order_count for r in Q.orders_per_customer(spark, src).collect()]
    assert counts == sorted(counts, reverse=True)


def test_orders_on_date(spark, src):
    assert [r.order_id for r in Q.orders_on_date(spark, src, dt.date(2026, 3, 1)).collect()] == [12, 12]


def _bag(df, *cols):
    return Counter(_rows(df.select(*cols) if cols else df))


def test_sellers_by_revenue(spark, src):
    # product 102 has no seller, 107 an unknown one; orders are not consulted
    assert _rows(Q.revenue_by_seller(spark, src)) == [
        (5, "S5", D("2500000000.00")),
        (1, "S1", D("31.00")),
        (2, "S2", D("10.00")),
        (3, "S3", D("4.00")),
        (6, "S6", D("0.00")),
        (7, "S7", D("-3.00")),
    ]


def test_successful_payments_by_method(spark, src):
    assert _rows(Q.payments_by_method(spark, src)) == [
        ("UPI", D("30.00")),
        ("Cash", D("5.00")),
        ("Card ", D("-0.50")),
        (None, None),
    ]
    assert _rows(Q.payments_by_method(spark, src, "Refunded")) == [("upi", D("10.00"))]


def test_category_revenue_by_month(spark, src):
    assert _bag(Q.category_month_revenue(spark, src)) == Counter(
        [
            ("Toys", 2025, 12, D("30.00")),
            ("Toys", 2026, 1, D("2500000010.00")),  # two category ids
            ("Toys", None, None, None),
            ("Tools", 2026, 3, D("6.00")),  # the order stands twice
            ("toys", 2026, 4, D("0.00")),
            ("toys", 2026, 5, D("4.00")),
            ("Toys ", 2026, 2, None),
        ]
    )


def test_status_counts_are_exact(spark, src):
    assert _rows(Q.order_status_summary(spark, src)) == [(3, 1, 2, 1, 1)]


def test_units_sold(spark, src):
    found = _rows(Q.units_by_product(spark, src))
    assert [units for *_, units in found] == [50000, 4, 3, 2, 2, 1, 0, -1]
    assert {(product, name, units) for product, name, units in found} == {
        (100, "Widget", 4),
        (101, "Widget", 2),
        (102, "Gadget", 3),
        (103, "Unsold", 1),
        (104, None, 50000),
        (105, "Orphan cat", 0),
        (106, "No cat", -1),
        (107, "Spare", 2),
    }


def test_lines_with_their_customer(spark, src):
    found = _bag(Q.lines_with_customer(spark, src), "order_id", "name", "city", "state", "category_name", "line_total")
    assert found == Counter(
        {
            (10, "Ann", "Pune", "Delhi", "Toys", D("20.00")): 1,
            (10, "Ann", "Pune", "Delhi", "Toys", D("5.00")): 2,
            (11, "Ann", "Pune", "Delhi", "Toys", D("10.00")): 1,
            (12, "Bob", "Delhi", "Delhi", "Tools", D("3.00")): 4,  # order and customer stand twice
            (15, "Dev", "Agra", "delhi", "Toys", D("2500000000.00")): 1,
            (15, "Dev", None, "Delhi ", "Toys", D("2500000000.00")): 1,
            (17, "Eve", None, None, "Toys ", None): 1,
            (18, "Fay", "Mumbai", "Maharashtra", "toys", D("0.00")): 1,
            (19, "Fay", "Mumbai", "Maharashtra", "toys", D("4.00")): 1,
        }
    )


def test_lines_with_their_seller(spark, src):
    assert _bag(Q.lines_with_seller(spark, src), "order_id", "product_id", "seller_name", "line_total") == Counter(
        {
            (10, 100, "S1", D("20.00")): 1,
            (11, 100, "S1", D("10.00")): 1,
            (14, 100, "S1", None): 1,
            (99, 100, "S1", D("1.00")): 1,
            (10, 101, "S2", D("5.00")): 2,
            (18, 103, "S3", D("0.00")): 1,
            (19, 103, "S3", D("4.00")): 1,
            (15, 104, "S5", D("2500000000.00")): 1,
            (15, 105, "S6", D("0.00")): 1,
            (16, 106, "S7", D("-3.00")): 1,
        }
    )
