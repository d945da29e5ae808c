"""Sorting, limiting and counting helpers, and the command line."""

import pytest

import made_up
from basketry.__main__ import main
from basketry.operators import explore


@pytest.fixture(scope="module")
def src(spark, tmp_path_factory):
    return made_up.write_tables(spark, tmp_path_factory.mktemp("explore"))


def _numbers(spark):
    return spark.createDataFrame([(3, "c"), (None, "n"), (1, "a"), (2, "b")], "x int, y string")


def test_sort_ascending_puts_nulls_first(spark):
    assert [r.x for r in explore.sort_ascending(_numbers(spark), "x").collect()] == [None, 1, 2, 3]


def test_sort_descending_puts_nulls_last(spark):
    assert [r.x for r in explore.sort_descending(_numbers(spark), "x").collect()] == [3, 2, 1, None]


def test_limit_needs_an_order(spark):
    with pytest.raises(ValueError):
        explore.limit_rows(_numbers(spark), 2, [])
    assert [r.x for r in explore.limit_rows(_numbers(spark), 2, ["y"]).collect()] == [1, 2]


def test_counts(spark):
    counts = {r.x: r["count"] for r in explore.value_counts(_numbers(spark).union(_numbers(spark)), "x").collect()}
    assert counts == {None: 2, 1: 2, 2: 2, 3: 2}


def test_orders_from_id(spark, src):
    from basketry.sources import raw

    orders = raw.read_raw_table(spark, src, "orders")
    assert sorted(r.order_id for r in explore.orders_from_id(orders, 17).collect()) == [17, 18, 19]


def test_command_line_report_and_refresh(spark, src, tmp_path, capsys):
    main(["report", "orders_by_status", "--source", src, "--rows", "3"])
    assert "order_count" in capsys.readouterr().out
    main(["explain", "revenue_by_month", "--source", src])
    assert "Physical Plan" in capsys.readouterr().out
    main(["refresh", "--source", src, "--warehouse", str(tmp_path / "wh"), "--database", "cli_test"])
    out = capsys.readouterr().out
    assert "gold_customer_orders_details" in out and "silver_orders" in out
    main(["merge", "--source", src, "--warehouse", str(tmp_path / "wh"), "--database", "cli_test"])
    assert "silver_orders now holds 14 rows" in capsys.readouterr().out
