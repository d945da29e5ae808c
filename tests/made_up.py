"""Small made-up marketplace tables with the awkward cases the jobs must handle.

All names, emails and amounts are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from pathlib import Path

from basketry import schemas

d = dt.date
ts = dt.datetime

CUSTOMERS = [
    (1, "Ann", "ann@shop.example", "Pune", "Delhi", d(2023, 1, 5)),
    (2, "Bob", "BOB@X.EXAMPLE ", "Delhi", "Delhi", None),
    (2, "Bob", "BOB@X.EXAMPLE ", "Delhi", "Delhi", None),  # exact copy
    (4, "Dev", "dev@", "Agra", "delhi", d(2024, 6, 1)),  # second version below
    (4, "Dev", "dev@new@example", None, "Delhi ", d(2024, 6, 1)),
    (5, "Eve", None, None, None, None),
    (6, "Fay", "fay", "Mumbai", "Maharashtra", d(2025, 2, 2)),  # never orders
]
CATEGORIES = [(1, "Toys"), (2, "Tools"), (3, "toys"), (4, "Toys"), (5, "Toys ")]
SELLERS = [
    (1, "S1", "Delhi", 4.5, d(2020, 1, 1)),
    (2, "S2", None, 5.0, None),
    (3, "S3", "Pune", float("nan"), d(2021, 1, 1)),
    (4, None, None, None, None),
    (5, "S5", "Agra", 0.5, d(2022, 1, 1)),
    (6, "S6", "Agra", 1.0, d(2022, 1, 1)),
    (7, "S7", "Agra", 5.5, d(2022, 1, 1)),
]
PRODUCTS = [
    (100, "Widget", 1, 1, D("10.00"), 5),
    (101, "Widget", 1, 2, D("12.00"), 0),  # same name, same category
    (102, "Gadget", 2, None, D("0.00"), -1),
    (103, "Unsold", 3, 3, None, None),
    (104, None, 4, 5, D("-1.00"), 2),  # NULL name, a second 'Toys' id
    (105, "Orphan cat", 99, 6, D("3.00"), 1),  # category that does not exist
    (106, "No cat", None, 7, D("3.00"), 1),
    (107, "Spare", 5, 99, D("1.00"), 1),  # seller that does not exist
]
ORDERS = [
    (10, 1, d(2025, 12, 5), "Delivered"),
    (11, 1, d(2026, 1, 10), "Cancelled"),
    (12, 2, d(2026, 3, 1), "Pending"),
    (12, 2, d(2026, 3, 1), "Pending"),  # exact copy
    (13, 2, d(2026, 3, 2), "Delivered"),  # no lines
    (14, None, None, "Delivered"),
    (15, 4, d(2026, 1, 20), "delivered"),
    (16, 77, d(2026, 2, 1), " Cancelled"),  # unknown customer
    (17, 5, d(2026, 2, 3), None),
    (18, 6, d(2026, 4, 1), "Out for Delivery"),  # previous month revenue 0
    (19, 6, d(2026, 5, 1), "Preparing"),
]
ORDER_LINES = [
    (10, 100, 2, D("10.00")),
    (10, 101, 1, D("5.00")),
    (10, 101, 1, D("5.00")),  # exact copy
    (11, 100, 1, D("10.00")),
    (12, 102, 3, D("1.00")),
    (14, 100, None, D("10.00")),
    (99, 100, 1, D("1.00")),  # order that does not exist
    (10, None, 1, D("1.00")),  # NULL product
    (15, 104, 50000, D("50000.00")),
    (15, 105, 0, D("3.00")),
    (16, 106, -1, D("3.00")),
    (17, 107, 2, None),
    (17, 999, 1, D("2.00")),  # unknown product
    (18, 103, 0, D("4.00")),
    (19, 103, 1, D("4.00")),
]
PAYMENTS = [
    (1, 10, "UPI", D("30.00"), "Success", d(2025, 12, 5)),
    (2, 10, "UPI", D("1.00"), "Failed", d(2025, 12, 5)),
    (3, 11, "upi", D("10.00"), "Refunded", None),
    (4, 12, "Card ", D("-0.50"), "Success", d(2026, 3, 1)),
    (5, 13, None, None, "Success", d(2026, 3, 2)),
    (6, 15, "Card", D("0.00"), None, d(2026, 1, 20)),
    (7, 99, "Cash", D("5.00"), "Success", d(2026, 1, 1)),
]
ORDER_CHANGES = [
    (900, 12, 2, d(2026, 3, 1), "Delivered", ts(2026, 3, 5, 10)),
    (901, 12, 2, d(2026, 3, 1), "Cancelled", ts(2026, 3, 4, 10)),  # late: older than 900
    (902, None, 1, d(2026, 6, 1), "Pending", ts(2026, 6, 1)),
    (902, None, 1, d(2026, 6, 1), "Pending", ts(2026, 6, 1)),  # replay
    (903, 10, None, None, None, ts(2026, 1, 1)),  # NULLs overwrite
    (904, 500, 5, d(2026, 6, 2), "Pending", ts(2026, 6, 2)),  # new keyed order
    (905, None, 6, None, "Delivered", ts(2026, 6, 3)),
    (906, 13, 2, d(2026, 3, 2), "Delivered", ts(2026, 3, 6)),
    (907, 13, 2, d(2026, 3, 2), "Cancelled", ts(2026, 3, 6)),  # same time: higher change_id wins
]

TABLES = {
    "customers": (CUSTOMERS, schemas.CUSTOMERS),
    "categories": (CATEGORIES, schemas.CATEGORIES),
    "sellers": (SELLERS, schemas.SELLERS),
    "products": (PRODUCTS, schemas.PRODUCTS),
    "shop_orders": (ORDERS, schemas.ORDERS),
    "order_lines": (ORDER_LINES, schemas.ORDER_ITEMS),
    "payments": (PAYMENTS, schemas.PAYMENTS),
    "order_changes": (ORDER_CHANGES, schemas.ORDER_CHANGES),
}


def write_tables(spark, folder: Path, empty: bool = False) -> str:
    """Write the made-up tables (or empty ones) as Parquet exports under ``folder``."""
    for name, (rows, schema) in TABLES.items():
        df = spark.createDataFrame([] if empty else rows, schema)
        df.coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return str(folder)
