"""Analyses built on the marts: revenue cuts, cohorts, stock alerts, profitability,
charge outcomes and reconciliations between systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.dates import month_of, wall_hour
from storefold.functions.labels import customer_lifecycle, customer_tier
from storefold.functions.money import cents_to_units, line_net_cents, mean_as_double, money
from storefold.operators.history import join_valid_version
from storefold.operators.ordered import neighbour, running_max_before
from storefold.operators.versions import latest_per_key
from storefold.plans.current import (
    current_erp_products,
    current_invoices,
    current_orders,
    current_payments,
    current_shop_customers,
    customer_ids,
    distinct_lines,
    distinct_listings,
    revenue_orders,
)
from storefold.operators.joins import left_join_spreading_nulls


def _revenue_measures():
    return [
        F.count(F.lit(1)).alias("orders_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        money(F.sum("total_price")).alias("gross_revenue"),
        money(F.sum("total_discounts")).alias("total_discounts"),
        money(F.sum("total_price") - F.sum("total_discounts")).alias("net_revenue"),
    ]


def monthly_revenue(shop_orders: DataFrame) -> DataFrame:
    """Revenue per month of creation over current, non-cancelled orders."""
    orders = revenue_orders(current_orders(shop_orders))
    return (orders.groupBy(month_of("created_at").alias("month"))
            .agg(*_revenue_measures(), mean_as_double("total_price").alias("avg_order_value")))


def revenue_restatements(shop_orders: DataFrame, first: str, last: str) -> DataFrame:
    """Revenue of each month as every month-end report from ``first`` to ``last`` showed it, and what changed since the report before.

    A report knows the rows loaded before its date. Each version of an order counts from the first report
    after its load until the first one after the load that replaced it, so it adds to one report and is
    taken from another; the reports between them are running sums over these few changes.
    """
    columns = ["id", "status", "total_price", "total_discounts", "created_at", "updated_at", "_fivetran_synced"]
    loads = shop_orders.select(*columns).dropDuplicates(["id", "_fivetran_synced"]).withColumn("hour", wall_hour("_fivetran_synced"))
    marked = running_max_before(loads, ["id"], "hour", "_fivetran_synced", "updated_at", "newest")
    current = marked.where(F.col("newest").isNull() | (F.col("updated_at") >= F.col("newest")))
    spans = neighbour(current, ["id"], "hour", "_fivetran_synced", ["_fivetran_synced"], "next_", following=True)
    report_after = lambda loaded: F.greatest(F.add_months(month_of(loaded), 1), F.lit(first).cast("date"))
    ends = F.when(F.col("next__fivetran_synced").isNotNull(), report_after("next__fivetran_synced"))
    changes = revenue_orders(spans).select(
        month_of("created_at").alias("month"), "total_price", "total_discounts",
        F.explode(F.array(F.struct(report_after("_fivetran_synced").alias("report_date"), F.lit(1).alias("sign")), F.struct(ends.alias("report_date"), F.lit(-1).alias("sign")))).alias("x"))
    changes = changes.select("*", "x.*").where(F.col("report_date") <= F.lit(last).cast("date")).groupBy("month", "report_date").agg(
        F.sum("sign").alias("orders_count"), F.sum(F.col("sign") * F.col("total_price")).alias("gross"),
        F.sum(F.col("sign") * F.col("total_discounts")).alias("discounts"), F.sum(F.when(F.col("total_discounts").isNotNull(), F.col("sign"))).alias("discounted"))

    reports = changes.groupBy("month").agg(F.min("report_date").alias("since")).select(
        "month", F.explode(F.sequence("since", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("report_date"))
    by_report = Window.partitionBy("month").orderBy("report_date")
    so_far = lambda name: F.sum(name).over(by_report)
    gross = money(so_far("gross"))
    shown = reports.join(changes, ["month", "report_date"], "left").select(
        "report_date", "month", so_far("orders_count").alias("orders_count"), gross.alias("gross_revenue"),
        F.when(so_far("discounted") > 0, money(gross - so_far("discounts"))).alias("net_revenue")).where("orders_count > 0")
    before = F.when(F.lag("report_date").over(by_report) == F.add_months("report_date", -1), F.lag("gross_revenue").over(by_report))
    return shown.withColumn("gross_change", money(F.col("gross_revenue") - before))


def payment_tiers(payments: DataFrame) -> DataFrame:
    """Tier of every paying customer from the sum of its succeeded current charges."""
    charges = current_payments(payments).where(F.col("customer_id").isNotNull())
    value = cents_to_units(F.sum(F.when(F.col("status") == "succeeded", F.col("amount")).otherwise(F.lit(0))))
    return (charges.groupBy("customer_id").agg(value.alias("_value"))
            .select("customer_id", customer_tier("_value").alias("customer_tier")))


def revenue_by_segment(shop_orders: DataFrame, shop_order_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly revenue by payment tier (``unknown`` for guest orders, ``low`` without charges)."""
    from storefold.plans.metrics import line_units

    orders = revenue_orders(current_orders(shop_orders))
    units = line_units(shop_order_lines).select(F.col("order_id").alias("_oid"), "total_units")
    tiers = payment_tiers(payments).withColumnRenamed("customer_id", "_cid")
    joined = left_join_spreading_nulls(orders.join(units, orders["id"] == units["_oid"], "left"),
                                      tiers, "customer_id", "_cid")
    tier = (F.when(F.col("customer_id").isNull(), F.lit("unknown"))
            .otherwise(F.coalesce(F.col("customer_tier"), F.lit("low"))))
    return (joined.groupBy(month_of("created_at").alias("month"), tier.alias("customer_tier"))
            .agg(*_revenue_measures(), F.coalesce(F.sum("total_units"), F.lit(0)).cast("long").alias("units_sold")))


def revenue_by_country(shop_orders: DataFrame, shop_customers: DataFrame) -> DataFrame:
    """Monthly revenue by the customer's country code (trimmed, upper case; ``unknown`` if none).

    ``net_revenue`` is NULL where all discounts are, as in the other revenue models.
    """
    orders = revenue_orders(current_orders(shop_orders))
    customers = current_shop_customers(shop_customers).select(
        F.col("id").alias("_cid"), F.upper(F.trim("country_code")).alias("_country"))
    joined = left_join_spreading_nulls(orders, customers, "customer_id", "_cid")
    country = F.coalesce(F.col("_country"), F.lit("unknown"))
    return (joined.groupBy(month_of("created_at").alias("month"), country.alias("country_code"))
            .agg(F.count(F.lit(1)).alias("orders_count"),
                 money(F.sum("total_price")).alias("gross_revenue"),
                 money(F.sum("total_price") - F.sum("total_discounts")).alias("net_revenue")))


def customer_cohorts(dim_customers: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order: size, value, revenue, churn."""
    with_orders = dim_customers.where(F.col("first_order_at").isNotNull())
    customers = F.count(F.lit(1))
    churned = F.count_if(F.col("customer_lifecycle") == "churned")
    return (with_orders.groupBy(month_of("first_order_at").alias("cohort_month"))
            .agg(customers.alias("customers"),
                 money(F.sum("payments_lifetime_value")).alias("payments_lifetime_value"),
                 money(F.sum("orders_net_revenue")).alias("orders_net_revenue"),
                 F.count_if(F.col("customer_lifecycle") == "active").alias("active_customers"),
                 churned.alias("churned_customers"),
                 (churned.cast("double") / customers).alias("churned_share")))


def stock_alerts(stock_levels: DataFrame) -> DataFrame:
    """Positions whose latest count is low or out of stock, with the quantity to reorder."""
    return (stock_levels.where(F.col("stock_status").isin("out_of_stock", "low_stock"))
            .select("warehouse_id", "product_code", "product_name", "snapshot_date", "quantity_available",
                    "reorder_point", "reorder_quantity", "stock_status"))


def revenue_lines(shop_orders: DataFrame, shop_order_lines: DataFrame) -> DataFrame:
    """Distinct lines of current, non-cancelled orders, with the order's creation time."""
    orders = revenue_orders(current_orders(shop_orders)).select(F.col("id").alias("_oid"), "created_at")
    lines = distinct_lines(shop_order_lines).select(
        "id", "order_id", "product_id", "quantity", "price", "total_discount")
    return lines.join(orders, lines["order_id"] == orders["_oid"], "inner").drop("_oid")


def product_profitability(shop_orders: DataFrame, shop_order_lines: DataFrame, shop_products: DataFrame,
                          erp_products: DataFrame) -> DataFrame:
    """Net line sales less cost of goods per ERP product, matched through the shop listing's handle.

    Lines are pre-aggregated per listing before meeting the product tables, so
    the hot shipping-protection product is one partial sum per task.
    """
    lines = revenue_lines(shop_orders, shop_order_lines).where(F.col("product_id").isNotNull())
    per_listing = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(line_net_cents("quantity", "price", "total_discount")).alias("net_cents"))
    listings = distinct_listings(shop_products).select(F.col("id").alias("_lid"), "handle")
    products = current_erp_products(erp_products).select("product_code", "unit_cost")
    joined = (per_listing.join(listings, per_listing["product_id"] == listings["_lid"], "inner")
              .join(products, F.col("handle") == products["product_code"], "inner"))
    net = cents_to_units(F.sum("net_cents"))
    cogs = money(F.sum(F.col("units") * F.col("unit_cost")))
    return (joined.groupBy("product_code")
            .agg(F.sum("units").cast("long").alias("units"), net.alias("net_sales"), cogs.alias("cost_of_goods"))
            .withColumn("gross_profit", money(F.col("net_sales") - F.col("cost_of_goods"))))


def listed_codes(shop_products: DataFrame, erp_products: DataFrame) -> DataFrame:
    """The ERP product code of every shop listing that has one: product_id, product_code."""
    known = erp_products.select("product_code").distinct()
    listings = distinct_listings(shop_products).select(F.col("id").alias("product_id"), F.col("handle").alias("product_code"))
    return listings.join(known, "product_code", "left_semi").select("product_id", "product_code")


def margin_at_sale_monthly(shop_orders: DataFrame, shop_order_lines: DataFrame, shop_products: DataFrame, erp_products: DataFrame,
                           product_history: DataFrame, spread: int = 32) -> DataFrame:
    """Monthly gross margin by product category, each line at the cost that was valid when it was ordered.

    A later change of cost or category leaves earlier months alone. Lines without a discount or a cost are
    only counted, as ``uncosted_lines``. The history is small against the lines, so its versions are
    copied ``spread`` times and no task gets all lines of a product that is in very many orders.
    """
    versions = listed_codes(shop_products, erp_products).join(
        product_history.select("product_code", "category_code", "unit_cost", "valid_from", "valid_to"), "product_code").drop("product_code")
    lines = revenue_lines(shop_orders, shop_order_lines).where(F.col("product_id").isNotNull())
    sold = join_valid_version(lines, versions, "product_id", "created_at", spread, "inner")
    costed = F.col("total_discount").isNotNull() & F.col("unit_cost").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(costed, value)), F.lit(0))
    sums = sold.groupBy(month_of("created_at").alias("month"), F.coalesce("category_code", F.lit("unknown")).alias("category_code")).agg(
        total(F.col("quantity")).cast("long").alias("units"),
        cents_to_units(total(line_net_cents("quantity", "price", "total_discount"))).alias("net_sales"),
        money(total(F.col("quantity") * F.col("unit_cost"))).alias("cost_of_goods"),
        F.count_if(~costed).alias("uncosted_lines"))
    return sums.select("month", "category_code", "units", "net_sales", "cost_of_goods",
                       money(F.col("net_sales") - F.col("cost_of_goods")).alias("gross_margin"), "uncosted_lines")


def baskets(shop_orders: DataFrame, shop_order_lines: DataFrame) -> DataFrame:
    """Each product of each current, non-cancelled order once: order_id, product_id."""
    return revenue_lines(shop_orders, shop_order_lines).where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the orders of both and of each.

    ``lift`` says how many times more often they meet than if customers chose products independently.
    ``baskets`` holds each order's products once; it is read several times, so it should be a stored table.
    """
    n_orders = baskets.select("order_id").distinct().count()
    one, other = (baskets.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = one.join(other, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    counted = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together") * F.lit(float(n_orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def top_products_monthly(shop_orders: DataFrame, shop_order_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products by net line sales in each month, ranked (ties: smaller product id)."""
    lines = (revenue_lines(shop_orders, shop_order_lines)
             .where(F.col("product_id").isNotNull() & F.col("total_discount").isNotNull()))
    monthly = (lines.groupBy(month_of("created_at").alias("month"), "product_id")
               .agg(F.sum(line_net_cents("quantity", "price", "total_discount")).alias("net_cents"),
                    F.sum("quantity").alias("units")))
    w = Window.partitionBy("month").orderBy(F.col("net_cents").desc(), F.col("product_id").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "product_id",
                         cents_to_units("net_cents").alias("net_sales"), F.col("units").cast("long").alias("units"))


def refund_rate_monthly(payments: DataFrame) -> DataFrame:
    """Charge outcomes per month of charge creation, with the refunded share of the amount."""
    charges = current_payments(payments)
    amount = F.sum("amount")
    refunded = F.sum("amount_refunded")
    return (charges.groupBy(month_of("created").alias("month"))
            .agg(F.count(F.lit(1)).alias("charges"),
                 F.count_if(F.col("status") == "succeeded").alias("succeeded"),
                 F.count_if(F.col("amount_refunded") > 0).alias("refunded_charges"),
                 cents_to_units(amount).alias("amount"),
                 cents_to_units(refunded).alias("amount_refunded"),
                 F.when(amount != 0, refunded.cast("double") / amount.cast("double")).alias("refund_rate")))


def invoice_payment_reconciliation(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Each current invoice against its current charges; flags amount or status disagreements."""
    inv = current_invoices(invoices)
    charges = (current_payments(payments).where(F.col("invoice_id").isNotNull())
               .groupBy("invoice_id")
               .agg(F.count(F.lit(1)).alias("charges"),
                    F.count_if(F.col("status") == "succeeded").alias("succeeded_charges"),
                    F.sum(F.when(F.col("status") == "succeeded", F.col("amount")).otherwise(F.lit(0)))
                    .alias("succeeded_cents")))
    joined = inv.join(charges, inv["id"] == charges["invoice_id"], "left")
    paid = cents_to_units("amount_paid")
    charged = cents_to_units(F.coalesce("succeeded_cents", F.lit(0)))
    difference = money(paid - charged)
    any_success = F.coalesce(F.col("succeeded_charges"), F.lit(0)) > 0
    is_paid = F.col("status") == "paid"
    mismatch = (difference != 0) | (is_paid & ~any_success) | ((F.col("status") != "paid") & any_success)
    return joined.select(
        F.col("id").alias("invoice_id"), F.col("status").alias("invoice_status"),
        cents_to_units("amount_due").alias("amount_due"), paid.alias("amount_paid"),
        F.coalesce("charges", F.lit(0)).cast("long").alias("charges"),
        charged.alias("charged_succeeded"), difference.alias("difference"), mismatch.alias("mismatch"))


def order_line_reconciliation(shop_orders: DataFrame, shop_order_lines: DataFrame) -> DataFrame:
    """Each current order's stored item total against the sum of its lines."""
    orders = current_orders(shop_orders)
    lines = (shop_order_lines.select("id", "order_id", "quantity", "price")
             .dropDuplicates(["id"])
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum(F.coalesce(F.col("quantity") * F.col("price"), F.lit(0))).alias("line_cents")))
    joined = orders.join(lines, orders["id"] == lines["order_id"], "left")
    lines_total = cents_to_units(F.coalesce("line_cents", F.lit(0)))
    difference = money(F.col("total_line_items_price") - lines_total)
    n_lines = F.coalesce("lines", F.lit(0)).cast("long")
    status = F.when(n_lines == 0, "no_lines").when(difference == 0, "match").otherwise("mismatch")
    return joined.select(
        F.col("id").alias("order_id"), F.col("total_line_items_price").alias("stored_items_total"),
        n_lines.alias("lines"), lines_total.alias("lines_total"), difference.alias("difference"),
        status.alias("status"))


def customer_system_coverage(shop_customers: DataFrame, pay_customers: DataFrame, shop_orders: DataFrame,
                             payments: DataFrame) -> DataFrame:
    """Customers known to one system or both, and orders and charges whose customer is unknown."""
    shop_ids = shop_customers.select(F.col("id").alias("cid")).distinct().withColumn("in_shop", F.lit(True))
    pay_ids = pay_customers.select(F.col("id").alias("cid")).distinct().withColumn("in_pay", F.lit(True))
    both = shop_ids.join(pay_ids, "cid", "full_outer")
    membership = both.agg(
        F.count_if(F.col("in_shop") & F.col("in_pay").isNull()).alias("shop_only"),
        F.count_if(F.col("in_pay") & F.col("in_shop").isNull()).alias("payments_only"),
        F.count_if(F.col("in_shop") & F.col("in_pay")).alias("both"))
    known = both.select(F.col("cid").alias("_known"))
    orders = current_orders(shop_orders).select("customer_id")
    charges = current_payments(payments).select("customer_id")
    # guests never reach the join, where their NULL key would pile onto one task
    guests = orders.agg(F.count_if(F.col("customer_id").isNull()).alias("guest_orders"))

    def orphans(rows: DataFrame, name: str) -> DataFrame:
        with_id = rows.where(F.col("customer_id").isNotNull())
        return (with_id.join(known, with_id["customer_id"] == known["_known"], "left_anti")
                .agg(F.count(F.lit(1)).alias(name)))

    orphan_orders = orphans(orders, "orphan_orders")
    orphan_charges = orphans(charges, "orphan_charges")

    def as_rows(counts: DataFrame) -> DataFrame:
        names = counts.columns
        pairs = ", ".join(f"'{n}', `{n}`" for n in names)
        return counts.select(F.expr(f"stack({len(names)}, {pairs}) AS (category, n)"))

    return as_rows(membership).unionByName(as_rows(guests)).unionByName(as_rows(orphan_orders)) \
        .unionByName(as_rows(orphan_charges)) \
        .select("category", F.col("n").cast("long").alias("n"))


def order_status_labels(shop_orders: DataFrame, order_statuses: DataFrame) -> DataFrame:
    """Current orders labelled with the order-status reference (NULL flags when unmatched)."""
    ref = F.broadcast(order_statuses)
    orders = current_orders(shop_orders).select(F.col("id").alias("order_id"), F.col("status").alias("order_status"))
    return (orders.join(ref, "order_status", "left")
            .select("order_id", "order_status", "is_terminal", "is_revenue"))


def payment_status_labels(shop_orders: DataFrame, payment_statuses: DataFrame) -> DataFrame:
    """Current orders labelled with the payment-status reference of their financial status."""
    ref = F.broadcast(payment_statuses)
    orders = current_orders(shop_orders).select(F.col("id").alias("order_id"),
                                                F.col("financial_status").alias("payment_status"))
    return (orders.join(ref, "payment_status", "left")
            .select("order_id", "payment_status", "is_successful", "is_terminal"))


def order_to_cash_monthly(shop_orders: DataFrame, order_statuses: DataFrame, payment_statuses: DataFrame) -> DataFrame:
    """How far the orders of each month have come from ordered to recognised and collected revenue.

    The references say which statuses are final, count as revenue or mean that the money came in. Orders
    whose status they don't have are counted as unlabelled and add to ``order_value`` only.
    """
    payment = payment_statuses.select(F.col("payment_status").alias("financial_status"), "is_successful")
    orders = (current_orders(shop_orders).withColumnRenamed("status", "order_status")
              .join(F.broadcast(order_statuses.withColumn("labelled", F.lit(True))), "order_status", "left")
              .join(F.broadcast(payment), "financial_status", "left"))

    def value(condition=None):
        price = F.col("total_price") if condition is None else F.when(condition, F.col("total_price"))
        return money(F.coalesce(F.sum(price), F.lit(0)))

    return orders.groupBy(month_of("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders_count"), value().alias("order_value"), value(~F.col("is_terminal")).alias("open_value"),
        value(F.col("is_revenue")).alias("recognised_revenue"), value(F.col("is_revenue") & F.col("is_successful")).alias("collected_revenue"),
        F.count_if(F.col("labelled").isNull()).alias("unlabelled_orders"))


# Aging buckets of open receivables, by whole days past the due date: (label, lowest day, highest day).
AGING_BUCKETS = [("not_due", None, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None)]


def earned_revenue_monthly(invoices: DataFrame) -> DataFrame:
    """Billed, earned and still deferred revenue by month and currency; drafts and void invoices do not count.

    An invoice is billed in the month of its first service day and earned evenly over its service days, up to the
    day before its period ends (at least one). Each month earns the whole cents reached by its end less those
    reached before it, so an invoice's months add up to its amount.
    """
    start = F.to_date("period_start")
    spread = current_invoices(invoices).where(~F.col("status").isin("draft", "void")).select(
        F.lower("currency").alias("currency"), F.col("amount_due").cast("long").alias("due"), start.alias("start"),
        F.greatest(F.datediff(F.to_date("period_end"), start), F.lit(1)).cast("long").alias("days"))
    spread = spread.withColumn("month", F.explode(F.expr("sequence(trunc(start, 'MM'), trunc(date_add(start, int(days - 1)), 'MM'), interval 1 month)")))
    by_end = F.least("days", F.datediff(F.add_months("month", 1), "start"))
    before = F.greatest(F.lit(0), F.datediff("month", "start"))
    reached = spread.select("*", by_end.alias("by_end"), before.alias("before"))
    cents = lambda day: F.expr(f"sign(due) * ((2 * abs(due) * {day} + days) div (2 * days))").cast("long")
    months = reached.groupBy("month", "currency").agg(
        F.coalesce(F.sum(F.when(F.trunc("start", "MM") == F.col("month"), F.col("due"))), F.lit(0)).alias("billed"),
        F.coalesce(F.sum(cents("by_end") - cents("before")), F.lit(0)).alias("earned"))
    so_far = Window.partitionBy("currency").orderBy("month")
    return months.select("month", "currency", cents_to_units("billed").alias("billed"), cents_to_units("earned").alias("earned"),
                         cents_to_units(F.sum(F.col("billed") - F.col("earned")).over(so_far)).alias("deferred"))


def invoice_aging(invoices: DataFrame, as_of) -> DataFrame:
    """Open receivables by currency and days past due at ``as_of``: invoices, customers and amount still owed.

    Open means the current invoice is ``open`` or ``uncollectible`` with an
    amount remaining above zero. Days past due count calendar days from the
    due date to the run date.
    """
    from storefold.functions.dates import ts_literal

    at = as_of if not isinstance(as_of, str) else ts_literal(as_of)
    open_items = current_invoices(invoices).where(
        F.col("status").isin("open", "uncollectible") & (F.col("amount_remaining") > 0))
    days = F.datediff(F.to_date(at), F.to_date("due_date"))
    bucket = None
    for label, low, high in AGING_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    return (open_items.groupBy(F.upper("currency").alias("currency"), bucket.alias("aging_bucket"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count_distinct("customer_id").alias("customers"),
                 cents_to_units(F.sum("amount_remaining")).alias("amount_remaining")))


def cohort_retention(shop_orders: DataFrame) -> DataFrame:
    """Share of each first-order cohort that orders again 0, 1, 2, ... months later.

    Counts current, non-cancelled orders of known customers. Orders collapse
    to one row per customer and month first, so even a customer with a huge
    order history is one row per month; the cohort of a customer is then a
    window over those few rows, and the cohort size a window over the few
    offsets of one cohort.
    """
    orders = revenue_orders(current_orders(shop_orders)).where(F.col("customer_id").isNotNull())
    months = orders.select("customer_id", month_of("created_at").alias("order_month")).distinct()
    by_customer = Window.partitionBy("customer_id")
    with_cohort = months.withColumn("cohort_month", F.min("order_month").over(by_customer))
    offset = F.months_between("order_month", "cohort_month").cast("int")
    active = (with_cohort.groupBy("cohort_month", offset.alias("months_since_first"))
              .agg(F.count(F.lit(1)).alias("customers")))
    cohort_size = F.max(F.when(F.col("months_since_first") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since_first", "customers",
                         cohort_size.alias("cohort_customers"),
                         (F.col("customers") / cohort_size).alias("retention_rate"))


def lifecycle_transitions_monthly(shop_orders: DataFrame, shop_customers: DataFrame, pay_customers: DataFrame, first: str, last: str) -> DataFrame:
    """How many customers move between lifecycle states from one month start to the next, for month starts from ``first`` to ``last``.

    A state depends on the last order before an instant. Orders collapse to the last one of each customer
    and month; it stays the last one from the next month's start to that after the customer's next order,
    so each customer adds at most one row for each month start, and those are counted where they arise.
    """
    orders = current_orders(shop_orders).where(F.col("customer_id").isNotNull())
    monthly = orders.groupBy("customer_id", month_of("created_at").alias("month")).agg(F.max("created_at").alias("last_order"))
    monthly = monthly.join(customer_ids(shop_customers, pay_customers), "customer_id", "left_semi")
    in_order = Window.partitionBy("customer_id").orderBy("month")
    since = F.add_months("month", 1)
    until = F.least(F.coalesce(F.lead("month").over(in_order), F.lit(last).cast("date")), F.lit(last).cast("date"))
    spans = monthly.select("last_order", F.lag("last_order").over(in_order).alias("order_before"), since.alias("since"),
                           F.greatest(since, F.lit(first).cast("date")).alias("from"), until.alias("until"))
    starts = spans.where("`from` <= until").withColumn("month_start", F.explode(F.sequence("from", "until", F.expr("interval 1 month"))))
    # at its first month start an order was not known a month before
    order_then = F.when(F.col("month_start") > F.col("since"), F.col("last_order")).otherwise(F.col("order_before"))
    at = lambda day: day.cast("timestamp_ntz")
    return starts.groupBy("month_start", customer_lifecycle(order_then, at(F.add_months("month_start", -1))).alias("previous_state"),
                          customer_lifecycle("last_order", at(F.col("month_start"))).alias("state")).agg(F.count(F.lit(1)).alias("customers"))


def supplier_lead_times(links: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Terms of every current, active supplier link, with the names of its product and supplier.

    A link whose product or supplier is unknown stays, with NULL in their columns.
    """
    current = latest_per_key(links, ["product_code", "supplier_id"], ["updated_date", "_batch_loaded_at"]).where("is_active")
    names = latest_per_key(products, "product_code", ["updated_date", "_batch_loaded_at"]).select("product_code", "product_name")
    terms = latest_per_key(suppliers, "supplier_id", ["_batch_loaded_at"]).select(
        "supplier_id", "supplier_name", F.col("is_active").alias("supplier_is_active"), "lead_time_days", "payment_terms_days")
    return current.join(names, "product_code", "left").join(terms, "supplier_id", "left").select(
        "product_code", "product_name", "supplier_id", "supplier_name", "supplier_is_active", "lead_time_days", "payment_terms_days",
        "priority", "purchase_price", "min_order_quantity")
