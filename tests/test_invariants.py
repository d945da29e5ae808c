"""The aggregate-first reports agree with sums over the row-level joins."""

from pyspark.sql import functions as F

from basketry.plans import queries as Q


def _total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_product_revenue_total_equals_joined_lines(spark, sf001):
    assert _total(Q.revenue_by_product(spark, sf001), "total_revenue") == _total(
        Q.lines_with_product(spark, sf001), "line_total"
    )


def test_customer_revenue_total_equals_joined_lines(spark, sf001):
    assert _total(Q.revenue_by_customer(spark, sf001), "total_revenue") == _total(
        Q.customer_order_lines(spark, sf001), "line_total"
    )


def test_category_months_add_up_to_lines_whose_order_exists(spark, sf001):
    by_month = {
        r.category_name: r.total
        for r in Q.category_month_revenue(spark, sf001).groupBy("category_name").agg(F.sum("total_revenue").alias("total")).collect()
    }
    joined = {
        r.category_name: r.total
        for r in Q.lines_with_order(spark, sf001).groupBy("category_name").agg(F.sum("line_total").alias("total")).collect()
    }
    assert by_month == joined


def test_seller_revenue_total_equals_joined_lines(spark, sf001):
    assert _total(Q.revenue_by_seller(spark, sf001), "total_revenue") == _total(
        Q.lines_with_seller(spark, sf001), "line_total"
    )


def test_monthly_revenue_splits_into_delivered_and_the_rest(spark, sf001):
    total = _total(Q.revenue_by_month(spark, sf001), "total_revenue")
    delivered = _total(Q.delivered_revenue_by_month(spark, sf001), "total_revenue")
    assert delivered == Q.delivered_revenue(spark, sf001).first().revenue
    assert delivered < total


def test_gold_details_have_one_row_per_joined_line(spark, sf001):
    assert Q.gold_customer_orders_details(spark, sf001).count() == Q.lines_with_customer(spark, sf001).count()
