"""Forecasts, recommendations and the stored customer and table lists against plain versions."""

import datetime as dt
import random
from math import sqrt

import made_up
from basketry import schemas
from basketry.plans import queries as Q


def _monthly(spark, counts, start=2022 * 12):
    """Orders of made-up months: ``counts[i]`` orders ``i`` months after ``start``."""
    days = [dt.date((start + i) // 12, (start + i) % 12 + 1, 1 + n % 28) for i, c in enumerate(counts) for n in range(c)]
    return spark.createDataFrame([(i, 1, day, None) for i, day in enumerate(days)], schemas.ORDERS)


def test_the_list_of_stored_tables_comes_from_the_catalog(spark, tmp_path):
    source = made_up.write_tables(spark, tmp_path / "source")
    found = sorted(tuple(r) for r in Q.stored_table_list(spark, source).collect())
    names = [f"{layer}_{e}" for layer in ("bronze", "silver") for e in schemas.ENTITY_ORDER] + ["gold_category_revenue", "gold_customer_orders_details"]
    assert found == sorted((name.split("_")[0], name) for name in names)
