"""Silver tables: every raw row kept, with derived columns added.

Nothing is deduplicated, trimmed, filled or dropped here; data quality rules
(:mod:`basketry.operators.quality`) report problems instead. Each function is a
single projection, so Spark fuses it with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketry import schemas
from basketry.functions import columns as C


def silver_customers(customers: DataFrame) -> DataFrame:
    """Customers plus ``email_domain`` and ``registration_year``."""
    return customers.withColumns(
        {
            "email_domain": C.email_domain("email"),
            "registration_year": C.registration_year("registration_date"),
        }
    )


def silver_orders(orders: DataFrame) -> DataFrame:
    """Orders plus ``is_completed`` and the order's ``order_year`` and ``order_month``."""
    return orders.withColumns(
        {
            "is_completed": C.order_completed_flag("order_status"),
            "order_year": C.order_year("order_date"),
            "order_month": C.order_month("order_date"),
        }
    )


def silver_order_items(order_items: DataFrame) -> DataFrame:
    """Order lines plus the exact ``line_total``."""
    return order_items.withColumn("line_total", C.line_total("quantity", "price_at_purchase"))


def silver_products(products: DataFrame) -> DataFrame:
    """Products plus ``stock_status``."""
    return products.withColumn("stock_status", C.stock_status("stock_quantity"))


def silver_payments(payments: DataFrame) -> DataFrame:
    """Payments with ``payment_id`` as text and ``amount`` kept to the cent."""
    return C.cast_columns(
        payments,
        {
            "payment_id": T.StringType(),
            "order_id": T.LongType(),
            "amount": schemas.MONEY,
            "payment_date": T.DateType(),
        },
    )


def silver_categories(categories: DataFrame) -> DataFrame:
    """Categories unchanged: names are neither trimmed nor merged."""
    return categories.select(*schemas.CATEGORIES.fieldNames())


def silver_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers unchanged: out-of-range ratings are reported, never filtered."""
    return sellers.select(*schemas.SELLERS.fieldNames())


SILVER_BUILDERS = {
    "customers": silver_customers,
    "categories": silver_categories,
    "products": silver_products,
    "sellers": silver_sellers,
    "orders": silver_orders,
    "order_items": silver_order_items,
    "payments": silver_payments,
}
