"""Business labels: customer tier and lifecycle, stock status, product margin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefold.functions.money import percent_of

TIERS = ("high", "medium", "low")
LIFECYCLES = ("active", "at_risk", "churned", "no_orders")
STOCK_STATUSES = ("in_stock", "low_stock", "out_of_stock")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def customer_tier(lifetime_value: Column | str, high: int = 1000, medium: int = 100) -> Column:
    """``high`` from ``high`` of payment value up, ``medium`` from ``medium``, else ``low`` (NULL counts as 0)."""
    v = F.coalesce(_c(lifetime_value), F.lit(0))
    return F.when(v >= high, "high").when(v >= medium, "medium").otherwise("low")


def customer_lifecycle(last_order_at: Column | str, as_of: Column, active_days: int = 90,
                       at_risk_days: int = 365) -> Column:
    """``no_orders``; ``active`` if the last order is within ``active_days`` of ``as_of``;
    ``at_risk`` within ``at_risk_days``; else ``churned``."""
    last = _c(last_order_at)
    return (F.when(last.isNull(), "no_orders")
            .when(last >= as_of - F.make_interval(days=F.lit(active_days)), "active")
            .when(last >= as_of - F.make_interval(days=F.lit(at_risk_days)), "at_risk")
            .otherwise("churned"))


def stock_status(available: Column | str, reorder_point: Column | str) -> Column:
    """``out_of_stock`` at or below 0, ``low_stock`` at or below the reorder point, else ``in_stock``.

    A NULL comparison falls through to ``in_stock``.
    """
    a, r = _c(available), _c(reorder_point)
    return (F.when(a <= 0, "out_of_stock")
            .when(a <= r, "low_stock")
            .otherwise("in_stock"))


def gross_margin(list_price: Column | str, unit_cost: Column | str) -> Column:
    """List price less unit cost."""
    return _c(list_price) - _c(unit_cost)


def margin_pct(list_price: Column | str, unit_cost: Column | str) -> Column:
    """Margin as a percentage of list price, 2 places, NULL when the price is 0 or NULL."""
    return percent_of(gross_margin(list_price, unit_cost), _c(list_price))


def with_tier(df, value_col: str = "payments_lifetime_value", high: int = 1000, medium: int = 100,
              out: str = "customer_tier"):
    """Add the customer tier of ``value_col``."""
    return df.withColumn(out, customer_tier(value_col, high, medium))


def with_lifecycle(df, as_of: Column, last_order_col: str = "last_order_at", active_days: int = 90,
                   at_risk_days: int = 365, out: str = "customer_lifecycle"):
    """Add the customer lifecycle stage at ``as_of``."""
    return df.withColumn(out, customer_lifecycle(last_order_col, as_of, active_days, at_risk_days))


def with_stock_status(df, available_col: str = "quantity_available", reorder_col: str = "reorder_point",
                      out: str = "stock_status"):
    """Add the stock status of each position."""
    return df.withColumn(out, stock_status(available_col, reorder_col))


def with_margin(df, list_col: str = "list_price", cost_col: str = "unit_cost"):
    """Add ``gross_margin`` and ``margin_pct``."""
    from storefold.functions.money import money

    return df.withColumns({"gross_margin": money(gross_margin(list_col, cost_col)),
                           "margin_pct": margin_pct(list_col, cost_col)})
