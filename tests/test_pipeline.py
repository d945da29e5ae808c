"""The whole job end to end: fresh warehouse, rerun, and the stored tables it reports."""

import made_up
import oracle
from basketry.plans import layers
from basketry.sources import raw


def test_full_refresh_twice_gives_the_same_tables(spark, tmp_path, warehouse):
    src = made_up.write_tables(spark, tmp_path / "src")
    expected = oracle.normalize(oracle.duckdb_rows(src, oracle.expected_sql("full_refresh_run"))[1])
    first = layers.full_refresh(spark, src, warehouse)
    assert oracle.normalize(first.collect()) == expected
    merged = oracle.normalize(warehouse.read("silver_orders").collect())
    second = layers.full_refresh(spark, src, warehouse)
    assert oracle.normalize(second.collect()) == expected
    assert oracle.normalize(warehouse.read("silver_orders").collect()) == merged
    # gold was built before the merge, from the raw orders: order 12 and its customer
    # both have a copy, so its one line appears four times
    assert warehouse.read(layers.GOLD_CUSTOMER_ORDERS_DETAILS).count() == 13
    # silver was built from bronze, not from the raw exports
    assert warehouse.read("silver_order_items").count() == raw.read_raw_table(spark, src, "order_items").count()


def test_checks_report_and_do_not_block(spark, tmp_path, warehouse):
    src = made_up.write_tables(spark, tmp_path / "src")
    layers.land_bronze(spark, src, warehouse)
    layers.build_silver(warehouse)
    findings = {(r.check_name, r.table_name): r.violations for r in layers.quality_checks(warehouse).collect()}
    assert findings[("invalid_rating", "sellers")] == 3  # NaN, 0.5 and 5.5; NULL is not a violation
    assert findings[("orphan_line", "order_lines")] == 2
    assert findings[("duplicate_key", "customers")] == 2
    assert len(findings) == 9


def test_full_refresh_from_csv_exports(spark, tmp_path, warehouse):
    import csv
    import math

    def text(value):
        if value is None:
            return ""
        if isinstance(value, float) and math.isnan(value):
            return "NaN"
        return value

    folder = tmp_path / "csv"
    folder.mkdir()
    for name, (rows, schema) in made_up.TABLES.items():
        with open(folder / f"{name}.csv", "w", newline="") as handle:
            out = csv.writer(handle)
            out.writerow(schema.fieldNames())
            out.writerows([text(v) for v in row] for row in rows)
    parquet = made_up.write_tables(spark, tmp_path / "parquet")
    expected = oracle.normalize(oracle.duckdb_rows(parquet, oracle.expected_sql("full_refresh_run"))[1])
    got = layers.full_refresh(spark, str(folder), warehouse, fmt="csv")
    assert oracle.normalize(got.collect()) == expected
