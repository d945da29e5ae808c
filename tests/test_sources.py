"""Raw reads against declared schemas, CSV exports, and stored tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from basketry import schemas
from basketry.sources import raw
from basketry.sources.raw import SchemaMismatchError
from basketry.sources.warehouse import Warehouse


def test_parquet_with_a_different_type_fails(spark, tmp_path):
    path = str(tmp_path / "order_lines.parquet")
    spark.createDataFrame([(1, 2, 3, 4.5)], "order_id bigint, product_id bigint, quantity bigint, price_at_purchase double") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        raw.read_raw_table(spark, str(tmp_path), "order_items")


def test_parquet_with_a_missing_column_fails(spark, tmp_path):
    path = str(tmp_path / "categories.parquet")
    spark.createDataFrame([(1,)], "category_id bigint").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        raw.read_raw_table(spark, str(tmp_path), "categories")


def test_csv_export_reads_with_declared_types(spark, tmp_path):
    path = tmp_path / "payments.csv"
    # made-up payments, written for this test
    path.write_text(
        "payment_id,order_id,payment_method,amount,payment_status,payment_date\r\n"
        "9001,5001,UPI,2.70,Success,2025-06-01\r\n"
        "9002,5002,Card,-0.50,Refunded,2025-06-02\r\n"
    )
    df = raw.read_raw_table(spark, str(tmp_path), "payments", fmt="csv")
    assert df.schema == schemas.PAYMENTS
    assert [(r.payment_id, r.amount, r.payment_date) for r in df.collect()] == [
        (9001, D("2.70"), dt.date(2025, 6, 1)),
        (9002, D("-0.50"), dt.date(2025, 6, 2)),
    ]


def test_csv_text_survives(spark, tmp_path):
    # awkward names, made up for this test
    names = ["a, b", 'say "hi"', "two\nlines", "dos\r\nlines", "back\rto start", "  spaces ", "", None, "Łódź", "\\", 'back\\"slash', "#1", "'", "NaN", '"']
    table = spark.createDataFrame(list(enumerate(names)), schemas.CATEGORIES)
    table.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "categories.csv"))
    found = raw.read_raw_table(spark, str(tmp_path), "categories", fmt="csv").collect()
    assert dict(map(tuple, found)) == dict(enumerate(names))


def test_csv_with_wrong_header_fails(spark, tmp_path):
    (tmp_path / "categories.csv").write_text("id,name\n1,Toys\n")
    with pytest.raises(Exception):
        raw.read_raw_table(spark, str(tmp_path), "categories", fmt="csv").collect()


def test_inferred_csv_is_checked_too(spark, tmp_path):
    path = tmp_path / "categories.csv"
    path.write_text("category_id,category_name\n1,Toys\n2,Tools\n")
    with pytest.raises(SchemaMismatchError):
        # inference gives int ids, the declared schema wants bigint
        raw.read_csv(spark, str(path), schemas.CATEGORIES, infer_schema=True)


def test_warehouse_overwrite_replaces_rows_and_lists_tables(spark, warehouse):
    warehouse.write(spark.createDataFrame([(1,), (2,)], "x int"), "numbers")
    warehouse.write(spark.createDataFrame([(3,)], "x int"), "numbers")
    assert [r.x for r in warehouse.read("numbers").collect()] == [3]
    assert warehouse.sql(f"select count(*) from {warehouse.qualified('numbers')}").first()[0] == 1
    assert "numbers" in {r.tableName for r in warehouse.tables().collect()}


def test_replace_may_read_the_table_it_replaces(spark, warehouse):
    warehouse.write(spark.createDataFrame([(1,), (2,)], "x int"), "numbers")
    current = warehouse.read("numbers")
    for power in (1, 2):
        warehouse.write(warehouse.read("numbers").selectExpr("x * 10 as x"), "numbers")
        assert sorted(r.x for r in warehouse.read("numbers").collect()) == [10**power, 2 * 10**power]
        # what was read before the first replacement is still there after it
        assert power == 2 or sorted(r.x for r in current.collect()) == [1, 2]


def test_a_failed_write_keeps_the_old_table(spark, warehouse):
    warehouse.write(spark.range(3).toDF("x"), "numbers")
    # made to fail after some rows are written
    failing = spark.range(0, 1000, 1, 4).selectExpr("if(id = 999, raise_error('stop'), id) as x")
    with pytest.raises(Exception, match="stop"):
        warehouse.write(failing, "numbers")
    fresh = Warehouse(spark, warehouse.location, warehouse.database)
    for reader in (warehouse, fresh):
        assert sorted(r.x for r in reader.read("numbers").collect()) == [0, 1, 2]
    assert fresh.write(spark.range(5).selectExpr("id as x", "'new' as y"), "numbers") == 5
    assert warehouse.read("numbers").count() == 5
    assert warehouse.read("numbers").columns == ["x", "y"]


def test_schema_describe(spark):
    df = spark.createDataFrame([], schemas.CATEGORIES)
    rows = [tuple(r) for r in raw.schema_describe(spark, df).collect()]
    assert rows == [(1, "category_id", "bigint", True), (2, "category_name", "string", True)]


def test_partitioned_table_round_trip(spark, warehouse):
    df = spark.createDataFrame(
        [(1, 2024, 1), (2, 2024, 2), (3, 2025, 1), (4, None, None)], "order_id bigint, order_year int, order_month int"
    )
    assert warehouse.write(df, "orders_by_month", partition_by=["order_year", "order_month"]) == 4
    back = warehouse.read("orders_by_month")
    assert sorted(tuple(r) for r in back.select("order_id", "order_year", "order_month").collect()) == sorted(
        tuple(r) for r in df.collect()
    )
    # a filter on the partition columns prunes directories instead of reading them
    assert back.where("order_year = 2024").count() == 2


@pytest.mark.parametrize("drifted_first", [True, False])
@pytest.mark.parametrize("columns", ["category_id, category_name as name", "category_id", "string(category_id), category_name"])
def test_every_part_file_of_an_export_is_checked(spark, tmp_path, drifted_first, columns):
    good = spark.createDataFrame([(1, "Books")], "category_id bigint, category_name string")
    parts = [good, good.selectExpr(*columns.split(", "))]
    for part in reversed(parts) if drifted_first else parts:
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "categories.parquet"))
    with pytest.raises(raw.SchemaMismatchError):
        raw.read_parquet(spark, str(tmp_path / "categories.parquet"), schemas.RAW_TABLES["categories"][1])
