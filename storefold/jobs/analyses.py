"""Jobs for the analyses: revenue cuts, cohorts, stock alerts, profitability and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.jobs.marts import NIGHTLY_RUN_AT, dim_customers_model
from storefold.plans import analyses, estimates, history, metrics, replenishment
from storefold.jobs.tables import written
from storefold.sources.lookups import order_status_reference, payment_status_reference
from storefold.sources.raw import Sources, read_source, table_location
from storefold.sources.schemas import PRODUCT_SUPPLIERS


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue of current, non-cancelled orders."""
    return analyses.monthly_revenue(Sources(spark, source_dir).shop_orders)


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue by customer payment tier."""
    s = Sources(spark, source_dir)
    return analyses.revenue_by_segment(s.shop_orders, s.shop_order_lines, s.payments)


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue by customer country."""
    s = Sources(spark, source_dir)
    return analyses.revenue_by_country(s.shop_orders, s.shop_customers)


def customer_cohorts(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_RUN_AT) -> DataFrame:
    """Cohorts of customers by month of first order."""
    return analyses.customer_cohorts(dim_customers_model(Sources(spark, source_dir), as_of))


def stock_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low and out-of-stock positions with what to reorder."""
    s = Sources(spark, source_dir)
    return analyses.stock_alerts(metrics.stock_levels(s.stock_snapshots, s.erp_products))


def inventory_daily_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every counted date of every position, written partitioned by snapshot date."""
    s = Sources(spark, source_dir)
    model = metrics.inventory_daily_history(s.stock_snapshots, s.erp_products)
    return written(spark, model, "inventory_daily_history", partition_by="snapshot_date")


def product_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales less cost of goods per product."""
    s = Sources(spark, source_dir)
    return analyses.product_profitability(s.shop_orders, s.shop_order_lines, s.shop_products, s.erp_products)


def top_products_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-selling products of each month."""
    s = Sources(spark, source_dir)
    return analyses.top_products_monthly(s.shop_orders, s.shop_order_lines)


def refund_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charge outcomes and refund rate per month."""
    return analyses.refund_rate_monthly(Sources(spark, source_dir).payments)


def invoice_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices against their charges."""
    s = Sources(spark, source_dir)
    return analyses.invoice_payment_reconciliation(s.invoices, s.payments)


def order_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders' stored item totals against their lines."""
    s = Sources(spark, source_dir)
    return analyses.order_line_reconciliation(s.shop_orders, s.shop_order_lines)


def customer_system_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per system and orders or charges with unknown customers."""
    s = Sources(spark, source_dir)
    return analyses.customer_system_coverage(s.shop_customers, s.pay_customers, s.shop_orders, s.payments)


def order_status_lookup(spark: SparkSession, source_dir: str, references: str | None = None) -> DataFrame:
    """Current orders labelled with the order-status reference (of ``references``, a folder, if given)."""
    return analyses.order_status_labels(Sources(spark, source_dir).shop_orders, order_status_reference(spark, references))


def payment_status_lookup(spark: SparkSession, source_dir: str, references: str | None = None) -> DataFrame:
    """Current orders labelled with the payment-status reference (of ``references``, a folder, if given)."""
    return analyses.payment_status_labels(Sources(spark, source_dir).shop_orders, payment_status_reference(spark, references))


def daily_unique_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct paying customers per day."""
    return estimates.daily_unique_customers_approx(Sources(spark, source_dir).shop_orders)


def monthly_active_payers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct successful payers per month."""
    return estimates.monthly_active_payers_approx(Sources(spark, source_dir).payments)


def order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order-value quantiles per month."""
    return estimates.order_value_quantiles(Sources(spark, source_dir).shop_orders)


def product_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1 % of order lines."""
    return estimates.product_heavy_hitters(Sources(spark, source_dir).shop_order_lines)


def invoice_aging(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_RUN_AT) -> DataFrame:
    """Open receivables by days past due at the run date."""
    return analyses.invoice_aging(Sources(spark, source_dir).invoices, as_of)


def earned_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed, earned and deferred revenue by month and currency."""
    return analyses.earned_revenue_monthly(Sources(spark, source_dir).invoices)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-order cohort ordering again in later months."""
    return analyses.cohort_retention(Sources(spark, source_dir).shop_orders)


def order_to_cash_monthly(spark: SparkSession, source_dir: str, references: str | None = None) -> DataFrame:
    """Ordered, open, recognised and collected revenue by month, by the status references (of ``references``, a folder, if given)."""
    orders = Sources(spark, source_dir).shop_orders
    return analyses.order_to_cash_monthly(orders, order_status_reference(spark, references), payment_status_reference(spark, references))


def margin_at_sale_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin by month and category at the costs valid when the orders were placed."""
    s = Sources(spark, source_dir)
    return analyses.margin_at_sale_monthly(s.shop_orders, s.shop_order_lines, s.shop_products, s.erp_products, history.scd2_products(s.erp_products))


def lifecycle_transitions_monthly(spark: SparkSession, source_dir: str, first: str = "2024-02-01", last: str = "2025-07-01") -> DataFrame:
    """Customers by lifecycle state at each month start and at the one before."""
    s = Sources(spark, source_dir)
    return analyses.lifecycle_transitions_monthly(s.shop_orders, s.shop_customers, s.pay_customers, first, last)


def revenue_restatements(spark: SparkSession, source_dir: str, first: str = "2024-02-01", last: str = "2025-07-01") -> DataFrame:
    """Each month's revenue as every month-end report showed it."""
    return analyses.revenue_restatements(Sources(spark, source_dir).shop_orders, first, last)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same orders, and how much more often than chance would give."""
    s = Sources(spark, source_dir)
    return analyses.products_bought_together(written(spark, analyses.baskets(s.shop_orders, s.shop_order_lines), "baskets"))


def demand_forecast(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_RUN_AT, days: int = 28) -> DataFrame:
    """Expected sales of every product in the ``days`` from the run date on, and the same forecast for the last ``days``."""
    s = Sources(spark, source_dir)
    daily = written(spark, replenishment.daily_units(s.shop_orders, s.shop_order_lines, s.shop_products, s.erp_products), "daily_units")
    return replenishment.demand_forecast(daily, as_of[:10], days)


def _supplier_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, table_location(source_dir, "erp_product_suppliers"), PRODUCT_SUPPLIERS)


def reorder_plan(spark: SparkSession, source_dir: str, order_date: str = NIGHTLY_RUN_AT[:10]) -> DataFrame:
    """What to reorder from whom for every low or empty stock position."""
    s = Sources(spark, source_dir)
    alerts = analyses.stock_alerts(metrics.stock_levels(s.stock_snapshots, s.erp_products))
    return replenishment.reorder_plan(alerts, _supplier_links(spark, source_dir), s.erp_suppliers, order_date)


def stock_cover(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_RUN_AT, days: int = 28) -> DataFrame:
    """How long each product's stock lasts at the sales of the last ``days``."""
    s = Sources(spark, source_dir)
    sold = replenishment.units_sold(s.shop_orders, s.shop_order_lines, s.shop_products, s.erp_products, as_of, days)
    levels = metrics.stock_levels(s.stock_snapshots, s.erp_products)
    return replenishment.stock_cover(levels, sold, _supplier_links(spark, source_dir), s.erp_suppliers, days)


def supplier_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead and payment terms of each supplier, for every product that it supplies."""
    s = Sources(spark, source_dir)
    links = _supplier_links(spark, source_dir)
    return analyses.supplier_lead_times(links, s.erp_suppliers, s.erp_products)
