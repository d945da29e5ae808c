"""Filters, projections, distinct values, counts and sorts for exploring a table.

Filters compare exactly (case and spaces count) and a NULL never matches, as
SQL does; Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_STATE = "Delhi"


def project_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Keep only the named columns, in the given order."""
    return df.select(*cols)


def customers_in_state(customers: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    return customers.where(F.col("state") == F.lit(state))


def customer_cities_in_state(customers: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    return customers_in_state(customers, state).select("name", "city")


def customer_state_label(customers: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Adds ``state_label``: '<state> Customer' for an exact match, else 'Other Customer'."""
    return customers.withColumn(
        "state_label",
        F.when(F.col("state") == F.lit(state), F.lit(f"{state} Customer")).otherwise(F.lit("Other Customer")),
    )


def orders_on_date(orders: DataFrame, date: dt.date | str) -> DataFrame:
    if isinstance(date, str):
        date = dt.date.fromisoformat(date)
    return orders.where(F.col("order_date") == F.lit(date))


def orders_from_id(orders: DataFrame, min_id: int) -> DataFrame:
    """Orders whose id is at least ``min_id``, e.g. the rows a merge inserted."""
    return orders.where(F.col("order_id") >= F.lit(min_id))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The values of one column that occur, exactly as spelled; NULL is one value."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per value of one column; NULL is one group. Partial counts combine map-side."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def sort_ascending(df: DataFrame, *keys: str) -> DataFrame:
    """Global sort on the keys, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def sort_descending(df: DataFrame, measure: str) -> DataFrame:
    """Global sort on a measure, highest first and NULLs last; ties in any order."""
    return df.orderBy(F.col(measure).desc_nulls_last())


def limit_rows(df: DataFrame, n: int, order_by: list[Column | str]) -> DataFrame:
    """The first ``n`` rows in a stated order, so the same rows come back every time."""
    if not order_by:
        raise ValueError("limit_rows needs an ordering so that the rows taken are repeatable")
    return df.orderBy(*order_by).limit(n)


def latest_payments(payments: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` payments with the latest date, the higher id first on equal dates; undated ones come last."""
    latest = limit_rows(payments, n, [F.desc_nulls_last("payment_date"), F.desc("payment_id")])
    return latest.select(F.col("payment_id").cast("string"), "amount", "payment_date")
