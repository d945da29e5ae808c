"""Growing tables loaded from deliveries, each file once. All rows are made up."""

import pytest

import made_up
import oracle
from basketry import schemas
from basketry.sources import deliveries
from basketry.sources.warehouse import Warehouse

ROWS = [*made_up.ORDERS, made_up.ORDERS[0]]


def deliver(spark, folder, parts):
    """One file for each named part of the orders."""
    for name, rows in parts.items():
        whole = folder / f"{name}-whole"
        spark.createDataFrame(rows, schemas.ORDERS).coalesce(1).write.parquet(str(whole))
        (part,) = whole.glob("*.parquet")
        (folder / "in").mkdir(exist_ok=True)
        (folder / "in" / f"{name}.parquet").write_bytes(part.read_bytes())
    return str(folder / "in")


def stored(warehouse):
    return oracle.normalize(deliveries.read_growing_table(warehouse, "orders", schemas.ORDERS).collect())


def test_each_file_is_loaded_once(spark, tmp_path, warehouse):
    assert stored(warehouse) == oracle.normalize([])
    folder = deliver(spark, tmp_path, {"a": ROWS[:4], "none": []})
    assert deliveries.load_new_files(warehouse, "orders", folder, schemas.ORDERS) == 2
    assert deliveries.load_new_files(warehouse, "orders", folder, schemas.ORDERS) == 0
    deliver(spark, tmp_path, {"b": ROWS[4:]})
    assert deliveries.load_new_files(Warehouse(spark, warehouse.location, warehouse.database), "orders", folder, schemas.ORDERS) == 1
    assert stored(warehouse) == oracle.normalize(ROWS)
    record = {(r.file_name, r.row_count) for r in deliveries.loaded_files(warehouse).collect()}
    assert record == {("a.parquet", 4), ("none.parquet", 0), ("b.parquet", len(ROWS) - 4)}


def test_a_load_that_stops_before_its_record_is_repeated_whole(spark, tmp_path, warehouse, monkeypatch):
    folder = deliver(spark, tmp_path, {"a": ROWS[:4], "b": ROWS[4:]})

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(Warehouse, "write", stop)
        deliveries.load_new_files(warehouse, "orders", folder, schemas.ORDERS)
    assert stored(warehouse) == oracle.normalize([])
    deliveries.load_new_files(warehouse, "orders", folder, schemas.ORDERS)
    assert stored(warehouse) == oracle.normalize(ROWS)
