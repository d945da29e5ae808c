"""Row-level joins of the order snowflake.

Every join is an inner equi-join on one shared key, so NULL keys never match
and a key on several rows multiplies the output. Inputs are the raw-shaped
tables; ``line_total`` is derived when the order lines do not carry it.

Plan shape, for scale:

* Dimensions are joined to each other before they meet the fact table
  (products with categories or sellers), so the order lines are joined once.
  Dimension columns are projected to what the output needs first.
* A dimension (products with their category or seller, customers) is
  broadcast only after measuring that it has at most
  ``basketry.broadcast.maxRows`` rows (default 1,000,000) and 64 MB of text and arrays,
  by one partial sum per partition.
* Beyond that the join is a sort-merge join, except for hot keys: the fact's
  most frequent keys (the best-selling product) are found by one map-side
  folded count and joined against a broadcast of only their dimension rows.
  The fact side is never broadcast: without statistics Spark may estimate a
  joined dimension as larger than the order lines and broadcast the lines,
  which the merge hint prevents.
* Joins between two fact tables (lines and orders) are left to Spark; with
  AQE a skewed partition there is split into several tasks.
* Aggregating reports avoid the row-level joins altogether; see
  :mod:`basketry.operators.revenue`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions import columns as C

BROADCAST_ROWS_CONF = "basketry.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT = 64 << 20
HOT_KEY_ROWS_CONF = "basketry.join.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 5_000_000


def broadcast_row_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def hot_key_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def hot_keys(fact: DataFrame, key: str, min_rows: int) -> list:
    """Values of ``key`` on at least ``min_rows`` fact rows, the most frequent first.

    One aggregation over the key column, folded map-side; at most (fact rows /
    ``min_rows``) values come back to the driver.
    """
    found = (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= min_rows)
        .orderBy(F.col("_rows").desc())
        .collect()
    )
    return [row[0] for row in found]


def fits_broadcast(df: DataFrame, rows: int) -> bool:
    """Whether ``df`` has at most ``rows`` rows and ``MAX_BROADCAST_TEXT`` bytes of text.

    Each partition sends one partial count and sum, so checking even a large
    dimension moves no rows. Arrays, structs and maps count by their length as text;
    other columns have a fixed width.
    """
    texts = [F.col(f.name) for f in df.schema if isinstance(f.dataType, T.StringType)]
    texts += [F.to_json(f.name) for f in df.schema if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
    texts = [F.coalesce(F.octet_length(text), F.lit(0)) for text in texts]
    size = F.coalesce(F.sum(sum(texts, F.lit(0)).cast("bigint")), F.lit(0))
    found = df.agg(F.count(F.lit(1)).alias("rows"), size.alias("text")).first()
    return found["rows"] <= rows and found["text"] <= MAX_BROADCAST_TEXT


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it is measured to fit; Spark plans its joins otherwise."""
    return F.broadcast(df) if fits_broadcast(df, broadcast_row_limit(df)) else df


def join_dimension(fact: DataFrame, dimension: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a fact table to a dimension on one key, broadcasting only what is provably small.

    A dimension of at most ``basketry.broadcast.maxRows`` rows is broadcast.
    A larger one is joined in two parts: fact rows whose key is hot (on at
    least ``basketry.join.hotKeyRows`` rows) meet a
    broadcast of just those keys' dimension rows, so a key holding a third of
    the fact never lands in one task; all other rows take a sort-merge join.
    The hot keys' dimension rows are measured first: when an id repeats on very
    many of them, the whole join is a sort-merge join, whose skewed partitions AQE
    splits. The fact table is never the broadcast side, and no row is dropped.
    """
    if fits_broadcast(dimension, broadcast_row_limit(dimension)):
        return fact.join(F.broadcast(dimension), key, how)
    hot = hot_keys(fact, key, hot_key_rows(fact))
    is_hot = F.coalesce(F.col(key).isin([F.lit(value) for value in hot]), F.lit(False))
    if not hot or not fits_broadcast(dimension.where(is_hot), DEFAULT_BROADCAST_ROWS):
        return fact.hint("merge").join(dimension, key, how)
    hot_part = fact.where(is_hot).join(F.broadcast(dimension.where(is_hot)), key, how)
    rest = fact.where(~is_hot).hint("merge").join(dimension.where(~is_hot), key, how)
    return hot_part.unionByName(rest)


def with_line_total(items: DataFrame) -> DataFrame:
    """Order lines with ``line_total``, derived unless already present."""
    if "line_total" in items.columns:
        return items
    return items.withColumn("line_total", C.line_total("quantity", "price_at_purchase"))


def lines_with_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with the name of the product it sold."""
    lines = with_line_total(items)
    return join_dimension(lines, products.select("product_id", "product_name"), "product_id").select(
        "order_id", "product_id", "product_name", "quantity", "price_at_purchase", "line_total"
    )


def orphan_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product id is NULL or names no product."""
    catalogue = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    lines = items.select("order_id", "product_id", "quantity", "price_at_purchase")
    return join_dimension(lines, catalogue, "product_id", "left_anti").select(
        "order_id", "product_id", "quantity", "price_at_purchase"
    )


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """(product_id, product_name, category_name): products that have a known category."""
    return join_dimension(
        products.select("product_id", "product_name", "category_id"),
        categories.select("category_id", "category_name"),
        "category_id",
    ).select("product_id", "product_name", "category_name")


def lines_with_category(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Order lines with their product name and category name."""
    lines = with_line_total(items)
    return join_dimension(lines, product_categories(products, categories), "product_id").select(
        "order_id", "product_id", "product_name", "quantity", "price_at_purchase", "line_total", "category_name"
    )


def lines_with_order(
    items: DataFrame, products: DataFrame, categories: DataFrame, orders: DataFrame
) -> DataFrame:
    """Categorised order lines with the customer of their order."""
    categorised = lines_with_category(items, products, categories)
    return categorised.join(orders.select("order_id", "customer_id"), "order_id").select(
        "order_id", "customer_id", "product_id", "product_name", "category_name", "quantity", "line_total"
    )


def _orders_with_customers(orders: DataFrame, customers: DataFrame, order_cols: list[str], customer_cols: list[str]) -> DataFrame:
    # orders are fewer than lines: attach the customer to the orders first,
    # then the lines meet one table on order_id
    return join_dimension(
        orders.select("order_id", "customer_id", *order_cols),
        customers.select("customer_id", *customer_cols),
        "customer_id",
    )


def lines_with_customer(
    items: DataFrame, products: DataFrame, categories: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Categorised order lines with the order's customer name, city and state."""
    categorised = lines_with_category(items, products, categories)
    buyers = _orders_with_customers(orders, customers, [], ["name", "city", "state"])
    return categorised.join(buyers, "order_id").select(
        "order_id", "customer_id", "name", "city", "state",
        "product_id", "product_name", "category_name", "quantity", "line_total",
    )


def orders_with_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order headers with their lines; orders without lines drop out."""
    lines = with_line_total(items)
    return orders.select("order_id", "customer_id", "order_date", "order_status").join(
        lines.select("order_id", "product_id", "quantity", "price_at_purchase", "line_total"), "order_id"
    ).select(
        "order_id", "customer_id", "order_date", "order_status",
        "product_id", "quantity", "price_at_purchase", "line_total",
    )


def customer_order_lines(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Customers joined to their orders and their orders' lines."""
    lines = with_line_total(items)
    buyers = _orders_with_customers(orders, customers, ["order_date", "order_status"], ["name", "city", "state"])
    return buyers.join(
        lines.select("order_id", "product_id", "quantity", "price_at_purchase", "line_total"), "order_id"
    ).select(
        "customer_id", "name", "city", "state", "order_id", "order_date", "order_status",
        "product_id", "quantity", "price_at_purchase", "line_total",
    )


def lines_with_seller(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Order lines with the product and the seller who lists it."""
    lines = with_line_total(items)
    listed = join_dimension(
        products.select("product_id", "product_name", "seller_id"), sellers.select("seller_id", "seller_name"), "seller_id"
    )
    return join_dimension(lines, listed, "product_id").select(
        "order_id", "product_id", "product_name", "seller_id", "seller_name",
        "quantity", "price_at_purchase", "line_total",
    )


def order_snowflake(
    customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """One denormalised row per matching customer, order, line, product and category."""
    lines = with_line_total(items).select("order_id", "product_id", "quantity", "line_total")
    buyers = _orders_with_customers(orders, customers, ["order_date", "order_status"], ["name"])
    catalogue = product_categories(products, categories)
    if fits_broadcast(catalogue, broadcast_row_limit(catalogue)):
        # names come last, so that they are not shuffled with the lines
        bought = lines.join(buyers, "order_id").join(F.broadcast(catalogue), "product_id")
    else:
        # the catalogue first: hot products are then counted on a plain scan of the lines
        bought = join_dimension(lines, catalogue, "product_id").join(buyers, "order_id")
    return bought.select(
        "customer_id", "name", "order_id", "order_date", "order_status",
        "product_id", "product_name", "category_name", "quantity", "line_total",
    )
