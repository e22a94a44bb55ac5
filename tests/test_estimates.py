"""Sketch-based estimates against exact brute-force answers on the same rows."""

from __future__ import annotations

import duckdb
import numpy as np

from frames import duck_for, sf_dir
from storefold.jobs import analyses

CURRENT_ORDERS = """
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _fivetran_synced DESC) = 1
"""


def _exact(con: duckdb.DuckDBPyConnection, sql: str) -> dict:
    return {r[0]: r[1] for r in con.execute(sql).fetchall()}


def test_daily_unique_customers_within_tolerance(spark):
    for folder in (sf_dir("sf0.01"), sf_dir("odd")):
        got = {r[0]: r[1] for r in analyses.daily_unique_customers_approx(spark, folder).collect()}
        exact = _exact(duck_for(folder), f"""
            WITH cur AS ({CURRENT_ORDERS})
            SELECT CAST(created_at AS DATE), count(DISTINCT customer_id) FROM cur
            WHERE status IS NOT NULL AND status <> 'cancelled' GROUP BY 1""")
        assert set(got) == set(exact)
        errors = []
        for day, n in exact.items():
            if n < 100:
                assert got[day] == n, (day, got[day], n)
            else:
                errors.append(abs(got[day] - n) / n)
                assert abs(got[day] - n) <= 0.10 * n
        assert not errors or np.mean(np.array(errors) <= 0.05) >= 0.95


def test_monthly_active_payers_within_tolerance(spark):
    for folder in (sf_dir("sf0.01"), sf_dir("odd")):
        got = {r[0]: r[1] for r in analyses.monthly_active_payers_approx(spark, folder).collect()}
        exact = _exact(duck_for(folder), """
            WITH cur AS (SELECT * FROM payments
                         QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC) = 1)
            SELECT CAST(date_trunc('month', created) AS DATE), count(DISTINCT customer_id) FROM cur
            WHERE status = 'succeeded' AND customer_id IS NOT NULL GROUP BY 1""")
        assert set(got) == set(exact)
        for month, n in exact.items():
            assert got[month] == n if n < 100 else abs(got[month] - n) <= 0.03 * n, (month, got[month], n)


def test_quantiles_are_order_values_near_the_exact_rank(spark):
    folder = sf_dir("sf0.01")
    con = duck_for(folder)
    values = {}
    for month, price in con.execute(f"""
            WITH cur AS ({CURRENT_ORDERS})
            SELECT CAST(date_trunc('month', created_at) AS DATE), CAST(total_price AS DOUBLE) FROM cur
            WHERE status IS NOT NULL AND status <> 'cancelled'""").fetchall():
        values.setdefault(month, []).append(price)
    for row in analyses.order_value_quantiles(spark, folder).collect():
        prices = np.sort(np.array(values[row.month]))
        n = len(prices)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in set(prices)
            ranks = np.nonzero(prices == v)[0]
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (row.month, q)


def test_heavy_hitters(spark):
    folder = sf_dir("sf0.01")
    got = {r.product_id: r.line_share_approx for r in analyses.product_heavy_hitters(spark, folder).collect()}
    exact = _exact(duck_for(folder), """
        WITH lines AS (SELECT DISTINCT id, product_id FROM shop_order_lines WHERE product_id IS NOT NULL)
        SELECT product_id, count(*) / (SELECT count(*) FROM lines) FROM lines GROUP BY product_id""")
    for product, share in exact.items():
        if share >= 0.01:
            assert abs(got[product] - share) <= 0.001
    assert all(exact[p] >= 0.005 for p in got)
    assert max(exact, key=exact.get) in got
