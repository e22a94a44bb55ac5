"""Column expressions shared by the models."""

from storefold.functions.dates import day_of, month_of, seconds_between, ts_literal, whole_days_between
from storefold.functions.keys import hash_key, version_id
from storefold.functions.labels import customer_lifecycle, customer_tier, gross_margin, margin_pct, stock_status
from storefold.functions.money import cents_to_units, line_net_cents, mean_as_double, money, sum_money

__all__ = [
    "cents_to_units", "customer_lifecycle", "customer_tier", "day_of", "gross_margin", "hash_key",
    "line_net_cents", "margin_pct", "mean_as_double", "money", "month_of", "seconds_between",
    "stock_status", "sum_money", "ts_literal", "version_id", "whole_days_between",
]
