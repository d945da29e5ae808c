"""Derived columns on made-up rows, edge cases included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions import columns as C
from basketry.operators import silver


def test_email_domain_edge_cases(spark):
    df = spark.createDataFrame(
        [("a@b",), ("a@b@c",), ("a@",), ("abc",), (None,), (" A@B.example ",), ("a@@b",)], "email string"
    )
    got = [r[0] for r in df.select(C.email_domain("email")).collect()]
    assert got == ["b", "b", "", None, None, "B.example ", ""]


def test_completed_flag_is_exact(spark):
    df = spark.createDataFrame([("Delivered",), ("delivered",), ("Delivered ",), (None,)], "order_status string")
    assert [r[0] for r in df.select(C.order_completed_flag()).collect()] == [1, 0, 0, 0]


def test_stock_status(spark):
    df = spark.createDataFrame([(1,), (0,), (-1,), (None,)], "stock_quantity int")
    got = [r[0] for r in df.select(C.stock_status()).collect()]
    assert got == ["in_stock", "out_of_stock", "out_of_stock", "out_of_stock"]


def test_line_total_is_exact_and_wide(spark):
    df = spark.createDataFrame(
        [(50000, Decimal("50000.00")), (3, Decimal("0.10")), (None, Decimal("1.00")), (2, None), (-1, Decimal("2.50"))],
        "quantity int, price_at_purchase decimal(12,2)",
    )
    out = df.select(C.line_total().alias("t"))
    assert out.schema["t"].dataType == schemas.LINE_TOTAL
    assert [r[0] for r in out.collect()] == [Decimal("2500000000.00"), Decimal("0.30"), None, None, Decimal("-2.50")]


def test_silver_payments_keep_cents_and_text_id(spark):
    rows = [(7, 1, "UPI", Decimal("2.70"), "Success", dt.date(2025, 1, 1)),
            (8, 2, "Card", Decimal("0.00"), "Failed", None),
            (9, 3, None, Decimal("-0.50"), None, dt.date(2025, 1, 2))]
    df = spark.createDataFrame(rows, schemas.PAYMENTS)
    out = silver.silver_payments(df)
    assert out.schema["payment_id"].dataType.simpleString() == "string"
    assert [(r.payment_id, r.amount) for r in out.collect()] == [
        ("7", Decimal("2.70")), ("8", Decimal("0.00")), ("9", Decimal("-0.50"))
    ]
    truncated = C.cast_columns(df, {"amount": "int"})
    assert [r.amount for r in truncated.collect()] == [2, 0, 0]


def test_silver_orders_calendar(spark):
    df = spark.createDataFrame(
        [(1, 5, dt.date(2024, 2, 29), "Delivered"), (2, None, None, None)], schemas.ORDERS
    )
    got = silver.silver_orders(df).select("is_completed", "order_year", "order_month").collect()
    assert [tuple(r) for r in got] == [(1, 2024, 2), (0, None, None)]


def test_date_offset(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 31),)], "d date")
    assert df.select(C.date_offset(F.col("d"), 3)).first()[0] == dt.date(2026, 1, 3)
