"""Compare a Spark DataFrame with the rows DuckDB returns for the SQL of the expected result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("customers", "categories", "products", "sellers", "shop_orders", "order_lines", "payments", "order_changes")
SQL_DIR = Path(__file__).resolve().parents[1] / "basketry" / "plans" / "sql"


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = Path(source_dir) / f"{table}.parquet"
        if path.is_dir():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        elif path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "NaN"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(map(_norm, value))
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_df, source_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the multisets of rows and the column names agree, else a short report."""
    names, expected = duckdb_rows(source_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != names:
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    a, b = normalize(got), normalize(expected)
    if a == b:
        return None
    extra = list((a - b).items())[:limit]
    missing = list((b - a).items())[:limit]
    return f"{sum(a.values())} rows vs {sum(b.values())}; only in spark: {extra}; only in sql: {missing}"
