"""Approximate reports against exact answers computed by DuckDB."""

import math

import oracle
from basketry.plans import queries as Q

EXACT_BUYERS = """select cast(year(order_date) as integer) y, cast(month(order_date) as integer) m,
  count(*) n, count(distinct customer_id) buyers from shop_orders group by 1, 2"""

ORDER_REVENUES = """select cast(year(o.order_date) as integer) y, o.order_id,
  sum(cast(l.quantity as decimal(10,0)) * l.price_at_purchase) r
from shop_orders o join order_lines l on o.order_id = l.order_id group by 1, 2 having r is not null"""


def test_distinct_buyers_within_five_percent(spark, sf001):
    exact = {(y, m): (n, b) for y, m, n, b in oracle.duckdb_rows(sf001, EXACT_BUYERS)[1]}
    got = Q.approx_distinct_buyers_by_month(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, buyers = exact[(r.order_year, r.order_month)]
        assert r.orders == n
        assert abs(r.estimated_buyers - buyers) <= 0.05 * buyers


def test_quantiles_within_rank_error(spark, sf001):
    by_year = {}
    for y, _, r in oracle.duckdb_rows(sf001, ORDER_REVENUES)[1]:
        by_year.setdefault(y, []).append(r)
    got = Q.approx_order_value_quantiles(spark, sf001).collect()
    assert {r.order_year for r in got} == set(by_year)
    for row in got:
        values = sorted(by_year[row.order_year])
        n = len(values)
        assert row.orders == n
        for q, answer in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = [i + 1 for i, v in enumerate(values) if v == answer]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
