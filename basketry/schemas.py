"""Declared schemas of the raw marketplace tables and the names of stored tables.

Raw exports are read against these schemas; a file whose column names or
types differ fails the load instead of silently changing a stored table.
Ids are BIGINT and money is DECIMAL(12,2) so sums stay exact.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
# quantity (INT, i.e. DECIMAL(10,0)) times a DECIMAL(12,2) price
LINE_TOTAL = T.DecimalType(23, 2)
# every money sum is reported at the widest decimal precision
MONEY_SUM = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("registration_date", T.DateType()),
)

CATEGORIES = _schema(
    ("category_id", T.LongType()),
    ("category_name", T.StringType()),
)

SELLERS = _schema(
    ("seller_id", T.LongType()),
    ("seller_name", T.StringType()),
    ("city", T.StringType()),
    ("rating", T.DoubleType()),
    ("joining_date", T.DateType()),
)

PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category_id", T.LongType()),
    ("seller_id", T.LongType()),
    ("price", MONEY),
    ("stock_quantity", T.IntegerType()),
)

ORDERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date", T.DateType()),
    ("order_status", T.StringType()),
)

ORDER_ITEMS = _schema(
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("price_at_purchase", MONEY),
)

PAYMENTS = _schema(
    ("payment_id", T.LongType()),
    ("order_id", T.LongType()),
    ("payment_method", T.StringType()),
    ("amount", MONEY),
    ("payment_status", T.StringType()),
    ("payment_date", T.DateType()),
)

ORDER_CHANGES = _schema(
    ("change_id", T.LongType()),
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date", T.DateType()),
    ("order_status", T.StringType()),
    ("changed_at", T.TimestampNTZType()),
)

SILVER_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date", T.DateType()),
    ("order_status", T.StringType()),
    ("is_completed", T.IntegerType()),
    ("order_year", T.IntegerType()),
    ("order_month", T.IntegerType()),
)

# Entity name -> (raw file stem, declared schema). The raw stems are the
# names the marketplace export uses; the entity names are ours.
RAW_TABLES: dict[str, tuple[str, T.StructType]] = {
    "customers": ("customers", CUSTOMERS),
    "categories": ("categories", CATEGORIES),
    "products": ("products", PRODUCTS),
    "sellers": ("sellers", SELLERS),
    "orders": ("shop_orders", ORDERS),
    "order_items": ("order_lines", ORDER_ITEMS),
    "payments": ("payments", PAYMENTS),
}

# The change feed is not a bronze entity; it is merged into silver orders.
ORDER_CHANGES_STEM = "order_changes"

# Entities in the order they are landed and promoted: dimensions first, so
# a partial run has always finished the tables later steps depend on.
ENTITY_ORDER = ("customers", "categories", "products", "sellers", "orders", "order_items", "payments")

# Order status values, compared exactly (case and spaces count).
ORDER_STATUSES = ("Delivered", "Cancelled", "Pending", "Out for Delivery", "Preparing")
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
PAYMENT_SUCCESS = "Success"


def bronze_name(entity: str) -> str:
    return f"bronze_{entity}"


def silver_name(entity: str) -> str:
    return f"silver_{entity}"
