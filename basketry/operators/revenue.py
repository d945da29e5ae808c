"""Revenue, count and ranking reports over the order snowflake.

Line revenue is ``quantity * price_at_purchase``, exact, NULL when either is
NULL. Sums skip NULLs and are NULL when every input is NULL, as SQL ``sum``.
Orders of every status count unless a report says otherwise.

**Aggregate before joining.** A report's answer equals "join every line to
its order / product / customer, then sum", but computing it that way moves
every line through every join. Instead each side is first collapsed to one
row per join key: lines to revenue per order or per product, orders and
dimensions to (key, attributes, number of copies). Joining those distinct
keys multiplies a per-key sum by the number of matching rows on the other
side, which is exactly what the row-level join would have summed, because
decimal sums are exact. This keeps the lines' shuffle to the partial
aggregates, and no join key can be skewed: a key appears once per side (once
per distinct attribute version, such as a customer's two names), however
many lines the best-selling product or a repeated order has. Spark's partial
aggregation folds a hot key's rows before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions import columns as C
from basketry.operators.explore import sort_ascending, sort_descending, value_counts
from basketry.operators.joins import join_dimension, with_line_total
from basketry.operators.ranking import rank_by, running_total

REVENUE = "revenue"
COPIES = "copies"


def _money_sum(c: Column | str) -> Column:
    return F.sum(c).cast(schemas.MONEY_SUM)


def _times(revenue: Column, copies: Column) -> Column:
    # a per-key sum counted once for every matching row on the other side
    return F.when(copies == 1, revenue).otherwise(revenue * copies)


def line_revenue_by(items: DataFrame, *keys: str, measure: str = "line_total") -> DataFrame:
    """Sum of line revenue (or another line measure) per key, NULL keys dropped."""
    lines = with_line_total(items)
    for key in keys:
        lines = lines.where(F.col(key).isNotNull())
    return lines.groupBy(*keys).agg(F.sum(measure).alias(REVENUE))


def copies_of(df: DataFrame, key: str, *attributes: str) -> DataFrame:
    """One row per distinct (key, attributes) with its number of rows; NULL keys dropped."""
    return df.where(F.col(key).isNotNull()).groupBy(key, *attributes).agg(F.count(F.lit(1)).alias(COPIES))


def order_months(orders: DataFrame) -> DataFrame:
    """(order_id, order_year, order_month, copies) for every order row."""
    dated = orders.select(
        "order_id",
        C.order_year("order_date").alias("order_year"),
        C.order_month("order_date").alias("order_month"),
    )
    return copies_of(dated, "order_id", "order_year", "order_month")


def _weighted(per_key: DataFrame, copies: DataFrame, key: str) -> DataFrame:
    """Join a per-key revenue to a copies table and weight it by the copies."""
    return per_key.join(copies, key).withColumn(REVENUE, _times(F.col(REVENUE), F.col(COPIES)))


def revenue_by_category(items: DataFrame, products: DataFrame, categories: DataFrame, measure_name: str = "total_revenue") -> DataFrame:
    """Revenue per category name, highest first. Ids sharing a name form one row."""
    per_product = line_revenue_by(items, "product_id")
    product_category = copies_of(
        products.select("product_id", "category_id").join(categories.select("category_id", "category_name"), "category_id"),
        "product_id",
        "category_name",
    )
    return (
        _weighted(per_product, product_category, "product_id")
        .groupBy("category_name")
        .agg(_money_sum(REVENUE).alias(measure_name))
        .transform(sort_descending, measure_name)
    )


def revenue_per_customer(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """(customer_id, name, total_revenue) over all orders' lines; unsorted."""
    per_order = line_revenue_by(items, "order_id")
    order_owner = copies_of(orders.where(F.col("customer_id").isNotNull()), "order_id", "customer_id")
    per_customer = (
        _weighted(per_order, order_owner, "order_id")
        .groupBy("customer_id")
        .agg(F.sum(REVENUE).alias(REVENUE))
    )
    named = copies_of(customers, "customer_id", "name")
    return _weighted(per_customer, named, "customer_id").select(
        "customer_id", "name", F.col(REVENUE).cast(schemas.MONEY_SUM).alias("total_revenue")
    )


def revenue_by_customer(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per (customer_id, name), ordered by customer_id; non-buyers absent."""
    return sort_ascending(revenue_per_customer(customers, orders, items), "customer_id", "name")


def _monthly(orders: DataFrame, items: DataFrame) -> DataFrame:
    per_order = line_revenue_by(items, "order_id")
    return (
        _weighted(per_order, order_months(orders), "order_id")
        .groupBy("order_year", "order_month")
        .agg(_money_sum(REVENUE).alias("total_revenue"))
    )


def revenue_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per (order_year, order_month) in time order, the NULL-date row first."""
    return sort_ascending(_monthly(orders, items), "order_year", "order_month")


def delivered_revenue_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue of orders whose status is exactly 'Delivered', per calendar month."""
    delivered = orders.where(F.col("order_status") == F.lit(schemas.DELIVERED))
    return revenue_by_month(delivered, items)


_MONTH = ("order_year", "order_month")


def delivered_month_sums(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, priced lines and all lines of delivered orders per month: sums that can be added and taken away."""
    lines = with_line_total(items).where("order_id is not null").groupBy("order_id")
    per_order = lines.agg(F.sum("line_total").alias("amount"), F.count("line_total").alias("priced"), F.count(F.lit(1)).alias("lines"))
    delivered = order_months(orders.where(F.col("order_status") == F.lit(schemas.DELIVERED)))
    return per_order.join(delivered, "order_id").groupBy(*_MONTH).agg(
        F.coalesce(F.sum(F.col("amount") * F.col(COPIES)), F.lit(0)).cast(schemas.MONEY_SUM).alias("amount"),
        F.sum(F.col("priced") * F.col(COPIES)).alias("priced"),
        F.sum(F.col("lines") * F.col(COPIES)).alias("lines"),
    )


def adjust_month_sums(stored: DataFrame, minus: DataFrame, plus: DataFrame) -> DataFrame:
    """Month sums without those of ``minus`` and with those of ``plus``; months left without lines go."""
    sums = ("amount", "priced", "lines")
    taken = minus.select(*_MONTH, *((-F.col(c)).alias(c) for c in sums))
    total = stored.unionByName(taken).unionByName(plus).groupBy(*_MONTH)
    return total.agg(F.sum("amount").cast(schemas.MONEY_SUM).alias("amount"), F.sum("priced").alias("priced"), F.sum("lines").alias("lines")).where("lines > 0")


def compare_month_sums(before: DataFrame, after: DataFrame) -> DataFrame:
    """Revenue per month before and after a change, in time order; NULL where no line has a price."""
    both = before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))

    def amount(is_after: bool) -> Column:
        return F.max(F.when((F.col("_after") == is_after) & (F.col("priced") > 0), F.col("amount")))

    return (
        both.groupBy(*_MONTH)
        .agg(amount(False).alias("revenue_before"), amount(True).alias("revenue_after"))
        .transform(sort_ascending, *_MONTH)
    )


def revenue_by_level(
    customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Revenue and distinct orders for every choice among category, month and customer state.

    ``by_category``, ``by_month`` and ``by_state`` tell a level's own NULL values from those
    that the level leaves out. An order's lines are folded to one row per category, its
    copies and customers to one per month and state. In either set, the first row that an
    order has of a value is marked, so that adding up marks counts each order once. Only
    the sums per category, month and state are then added up to the other levels.
    """
    listed = copies_of(products.join(categories.select("category_id", "category_name"), "category_id"), "product_id", "category_name")
    lines = with_line_total(items).where("order_id is not null").select("order_id", "product_id", "line_total")
    sold = join_dimension(lines, listed, "product_id").groupBy("order_id", "category_name")
    sold = sold.agg(F.sum(_times(F.col("line_total"), F.col(COPIES))).alias(REVENUE))

    month = F.trunc("order_date", "month").alias("month")
    homes = copies_of(customers, "customer_id", "state")
    placed = join_dimension(orders.where("order_id is not null").select("order_id", "customer_id", month), homes, "customer_id")
    placed = placed.groupBy("order_id", "month", "state").agg(F.sum(COPIES).alias(COPIES))

    def first(keys: Sequence[str], rest: Sequence[str]) -> Column:
        return (F.row_number().over(Window.partitionBy("order_id", *keys).orderBy(*rest)) == 1).cast("int")

    sold = sold.withColumn("_category", first([], ["category_name"]))
    placed = placed.select("*", first(["state"], ["month"]).alias("_state"), first(["month"], ["state"]).alias("_month"), first([], ["month", "state"]).alias("_order"))
    bought = placed.join(sold, "order_id")
    levels = ("category_name", "month", "state")
    marks = ("by_category", "by_month", "by_state")
    place = {(True, True): F.lit(1), (True, False): F.col("_month"), (False, True): F.col("_state"), (False, False): F.col("_order")}
    # for each level, what to add up so that each order counts once per combination of its values
    once = {(True, *by): mark for by, mark in place.items()} | {(False, *by): mark * F.col("_category") for by, mark in place.items()}
    names = [f"_orders_{i}" for i in range(len(once))]
    sums = bought.groupBy(*levels).agg(
        F.sum(F.col(REVENUE) * F.col(COPIES)).alias(REVENUE), *[F.sum(mark).alias(name) for mark, name in zip(once.values(), names)]
    )
    total = sums.cube(*levels).agg(
        *[(F.grouping(c) == 0).alias(mark) for c, mark in zip(levels, marks)],
        _money_sum(REVENUE).alias("total_revenue"),
        *[F.sum(name).alias(name) for name in names],
    )
    is_level = [(F.struct(*marks) == F.struct(*map(F.lit, level)), name) for level, name in zip(once, names)]
    total = total.withColumn("orders", F.coalesce(*[F.when(found, F.col(name)) for found, name in is_level]))
    # an empty table still has a grand total in SQL
    return total.where("orders > 0").select(*marks, *levels, "total_revenue", "orders")


def customer_revenue_share(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Customers with the share of all revenue that they and those above them bring in.

    Class A customers reach 80% of revenue, B 95%; equal revenues share class and percentage.
    """
    earned = running_total(revenue_per_customer(customers, orders, items), "total_revenue")
    above, upto, whole = F.col("total_above"), F.col("total_above") + F.col("total_of_value"), F.col("total_of_all")
    counts = F.coalesce(F.col("total_revenue") > 0, F.lit(False))
    revenue_class = F.when(counts & (100 * above < 80 * whole), "A").when(counts & (100 * above < 95 * whole), "B").otherwise("C")
    percent = F.when(counts, 100 * upto.cast("double") / whole.cast("double")).otherwise(F.lit(100.0))
    return earned.select("customer_id", "name", "total_revenue", percent.alias("cumulative_pct"), revenue_class.alias("revenue_class"))


def revenue_by_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (product_id, product_name), highest first; unsold products absent."""
    per_product = line_revenue_by(items, "product_id")
    named = copies_of(products, "product_id", "product_name")
    return (
        _weighted(per_product, named, "product_id")
        .select("product_id", "product_name", F.col(REVENUE).cast(schemas.MONEY_SUM).alias("total_revenue"))
        .transform(sort_descending, "total_revenue")
    )


def units_by_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per (product_id, product_name), most first."""
    per_product = line_revenue_by(items, "product_id", measure="quantity")
    named = copies_of(products, "product_id", "product_name")
    return (
        _weighted(per_product, named, "product_id")
        .select("product_id", "product_name", F.col(REVENUE).cast("bigint").alias("total_quantity"))
        .transform(sort_descending, "total_quantity")
    )


def revenue_by_seller(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Revenue per (seller_id, seller_name) of the products sold, highest first."""
    per_product = line_revenue_by(items, "product_id")
    listed = copies_of(
        products.select("product_id", "seller_id").join(sellers.select("seller_id", "seller_name"), "seller_id"),
        "product_id",
        "seller_id",
        "seller_name",
    )
    return (
        _weighted(per_product, listed, "product_id")
        .groupBy("seller_id", "seller_name")
        .agg(_money_sum(REVENUE).alias("total_revenue"))
        .transform(sort_descending, "total_revenue")
    )


def payments_by_method(payments: DataFrame, status: str = schemas.PAYMENT_SUCCESS) -> DataFrame:
    """Sum of amount per payment method among payments with exactly this status."""
    return (
        payments.where(F.col("payment_status") == F.lit(status))
        .groupBy("payment_method")
        .agg(_money_sum("amount").alias("total_amount"))
        .transform(sort_descending, "total_amount")
    )


def order_status_summary(orders: DataFrame) -> DataFrame:
    """One row counting orders whose status is exactly each of the five known values."""
    names = ("delivered_orders", "cancelled_orders", "pending_orders", "out_for_delivery_orders", "preparing_orders")
    return orders.agg(
        *[
            F.count_if(F.col("order_status") == F.lit(status)).alias(name)
            for status, name in zip(schemas.ORDER_STATUSES, names)
        ]
    )


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders per exact status value, NULL as one group."""
    return value_counts(orders, "order_status", "order_count")


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Orders per customer id (NULL as one group), most first."""
    return (
        orders.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("order_count").desc())
    )


def order_revenues(orders: DataFrame, items: DataFrame, *order_cols: str) -> DataFrame:
    """Revenue of each order with lines: (order_id, *order_cols, revenue).

    An order row repeated n times counts its lines n times, as joining the
    order rows to the lines would.
    """
    per_order = line_revenue_by(items, "order_id")
    return _weighted(per_order, copies_of(orders, "order_id", *order_cols), "order_id").select(
        "order_id", *order_cols, REVENUE
    )


def average_order_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Mean order revenue (DOUBLE) over orders with lines and a non-NULL revenue."""
    return order_revenues(orders, items).agg(
        F.try_divide(F.sum(REVENUE).cast("double"), F.count(REVENUE).cast("double")).alias("avg_revenue")
    )


def delivered_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Total revenue of orders whose status is exactly 'Delivered'."""
    delivered = orders.where(F.col("order_status") == F.lit(schemas.DELIVERED))
    return order_revenues(delivered, items).agg(_money_sum(REVENUE).alias("revenue"))


def cancellation_rate(orders: DataFrame) -> DataFrame:
    """Total orders, cancelled orders and their percentage (NULL for no orders)."""
    counts = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == F.lit(schemas.CANCELLED)).alias("cancelled_orders"),
    )
    return counts.withColumn(
        "cancellation_rate",
        F.try_divide(F.col("cancelled_orders").cast("double"), F.col("total_orders").cast("double")) * F.lit(100.0),
    )


def customer_revenue_rank(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Buying customers ranked by revenue, highest first; ties share a rank."""
    ranked = rank_by(revenue_per_customer(customers, orders, items), "total_revenue", rank_col="rank")
    ranked = ranked.withColumn("rank", F.col("rank").cast("int"))
    return ranked.orderBy("rank", "customer_id")


def monthly_revenue_growth(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Month-over-month growth within each year; each year's first month has none.

    After aggregation there is at most one row per month, so the window per
    year holds at most twelve rows.
    """
    monthly = _monthly(orders, items).select(
        F.col("order_year").alias("year"), F.col("order_month").alias("month"), F.col("total_revenue").alias("revenue")
    )
    previous = F.lag("revenue", 1).over(Window.partitionBy("year").orderBy("month"))
    with_prev = monthly.withColumn(
        "prev_month_revenue", F.when(F.col("year").isNotNull(), previous).cast(schemas.MONEY_SUM)
    )
    growth = F.try_divide(
        (F.col("revenue") - F.col("prev_month_revenue")).cast("double"),
        F.col("prev_month_revenue").cast("double"),
    ) * F.lit(100.0)
    return with_prev.withColumn("growth_percentage", growth).orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()
    )


def revenue_by_category_product(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """(category_name, product_name, revenue), names compared exactly."""
    per_product = line_revenue_by(items, "product_id")
    named = copies_of(
        products.select("product_id", "product_name", "category_id").join(
            categories.select("category_id", "category_name"), "category_id"
        ),
        "product_id",
        "category_name",
        "product_name",
    )
    return (
        _weighted(per_product, named, "product_id")
        .groupBy("category_name", "product_name")
        .agg(_money_sum(REVENUE).alias("revenue"))
    )


def product_rank_in_category(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product names ranked by revenue within each category name; every rank is returned."""
    rows = revenue_by_category_product(items, products, categories)
    return rank_by(rows, "revenue", partition_by=["category_name"], rank_col="rank").withColumn("rank", F.col("rank").cast("int"))


def top_products_in_category(items: DataFrame, products: DataFrame, categories: DataFrame, k: int = 3) -> DataFrame:
    """Rows of :func:`product_rank_in_category` with rank at most ``k``; boundary ties kept."""
    return product_rank_in_category(items, products, categories).where(F.col("rank") <= k)


def category_month_revenue(
    items: DataFrame, products: DataFrame, categories: DataFrame, orders: DataFrame
) -> DataFrame:
    """Revenue per (category_name, order_year, order_month).

    Lines meet their order's month first (no key is hot on order_id), are
    summed per (product, month), and only those sums meet the catalogue, so
    the best-selling product's lines never pass through a join together.
    """
    lines = with_line_total(items).where(F.col("product_id").isNotNull())
    per_product_month = (
        lines.select("order_id", "product_id", "line_total")
        .join(order_months(orders), "order_id")
        .withColumn(REVENUE, _times(F.col("line_total"), F.col(COPIES)))
        .groupBy("product_id", "order_year", "order_month")
        .agg(F.sum(REVENUE).alias(REVENUE))
    )
    product_category = copies_of(
        products.select("product_id", "category_id").join(categories.select("category_id", "category_name"), "category_id"),
        "product_id",
        "category_name",
    )
    return (
        _weighted(per_product_month, product_category, "product_id")
        .groupBy("category_name", "order_year", "order_month")
        .agg(_money_sum(REVENUE).alias("total_revenue"))
    )


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per distinct order: line revenue, successful payments and their difference.

    All three inputs are reduced to one row per order_id before the joins.
    """
    order_ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    per_order = line_revenue_by(items, "order_id").withColumnRenamed(REVENUE, "line_revenue")
    paid = (
        payments.where(F.col("payment_status") == F.lit(schemas.PAYMENT_SUCCESS))
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid_amount"))
    )
    joined = order_ids.join(per_order, "order_id", "left").join(paid, "order_id", "left")
    return joined.select(
        "order_id",
        F.col("line_revenue").cast(schemas.MONEY_SUM).alias("line_revenue"),
        F.col("paid_amount").cast(schemas.MONEY_SUM).alias("paid_amount"),
        (F.col("paid_amount") - F.col("line_revenue")).cast(schemas.MONEY_SUM).alias("difference"),
    )


def approx_distinct_buyers_by_month(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Orders and an estimate of distinct non-NULL customer ids per month.

    HyperLogLog++ sketches merge map-side, so a month's buyers are never
    gathered in one place; ``relative_error`` is the sketch's standard error.
    """
    return orders.groupBy(
        C.order_year("order_date").alias("order_year"), C.order_month("order_date").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", relative_error).alias("estimated_buyers"),
    )


def approx_order_value_quantiles(
    orders: DataFrame, items: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 500
) -> DataFrame:
    """Per order year: number of order revenues and their approximate quantiles.

    ``percentile_approx`` keeps a mergeable sketch whose rank error is at most
    n / ``accuracy``; it returns values that occur in the data.
    """
    # one revenue per (order_id, year): an id with several dates counts once per year
    dated = orders.select("order_id", C.order_year("order_date").alias("order_year"))
    per_order = order_revenues(dated, items, "order_year").where(F.col(REVENUE).isNotNull())
    names = [f"p{round(q * 100)}" for q in quantiles]
    sketch = F.percentile_approx(F.col(REVENUE), list(quantiles), accuracy)
    return (
        per_order.groupBy("order_year")
        .agg(F.count(F.lit(1)).alias("orders"), sketch.alias("_q"))
        .select(
            "order_year",
            "orders",
            *[F.col("_q")[i].cast(schemas.MONEY_SUM).alias(name) for i, name in enumerate(names)],
        )
    )
