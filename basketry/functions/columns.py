"""Column expressions for the derived silver columns.

All are built-in Spark expressions, evaluated inside whole-stage codegen.
Each takes and returns a :class:`~pyspark.sql.Column` so it can be used in
``select``, ``withColumns`` or a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email: Column | str = "email") -> Column:
    """The text between the first '@' and the next '@' (or the end), exactly as stored.

    'a@b' and 'a@b@c' give 'b', 'a@' gives '', and a NULL email or one
    without '@' gives NULL. No trimming or case folding.
    """
    # split keeps trailing empty pieces; get() is NULL past the end of the array
    return F.get(F.split(_col(email), "@"), 1)


def registration_year(registration_date: Column | str = "registration_date") -> Column:
    return F.year(_col(registration_date))


def order_completed_flag(order_status: Column | str = "order_status") -> Column:
    """1 when the status is exactly 'Delivered', else 0 (variant spellings and NULL too)."""
    return F.when(_col(order_status) == F.lit(schemas.DELIVERED), F.lit(1)).otherwise(F.lit(0))


def order_year(order_date: Column | str = "order_date") -> Column:
    return F.year(_col(order_date))


def order_month(order_date: Column | str = "order_date") -> Column:
    return F.month(_col(order_date))


def line_total(quantity: Column | str = "quantity", price: Column | str = "price_at_purchase") -> Column:
    """Quantity times the unit price charged, exact to the cent.

    INT times DECIMAL(12,2) is DECIMAL(23,2), wide enough for any product of
    the two, so it never overflows; NULL when either factor is NULL.
    """
    return (_col(quantity).cast(T.DecimalType(10, 0)) * _col(price)).cast(schemas.LINE_TOTAL)


def stock_status(stock_quantity: Column | str = "stock_quantity") -> Column:
    """'in_stock' above zero, else 'out_of_stock' (zero, negative and NULL alike)."""
    return F.when(_col(stock_quantity) > 0, F.lit("in_stock")).otherwise(F.lit("out_of_stock"))


def date_offset(date: Column | str, days: int) -> Column:
    """A date moved by whole days."""
    return F.date_add(_col(date), days)


def cast_columns(df: DataFrame, types: dict[str, T.DataType | str]) -> DataFrame:
    """Retype the named columns in one projection, keeping column order.

    Casting a decimal to an integer truncates toward zero (-0.50 becomes 0),
    which is why silver payments keep their amount as a decimal.
    """
    return df.withColumns({name: F.col(name).cast(dtype) for name, dtype in types.items()})
