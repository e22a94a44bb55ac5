"""Explicit schemas of the ten raw landing tables.

Every job reads its sources with these schemas, never by inference, so a
column that changes type upstream fails at the scan instead of deep in a join.
Money in currency units is ``decimal(18,2)``; ``bigint`` money columns hold
cents. Timestamps are wall-clock UTC without a time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_L, _S, _B, _D = T.LongType(), T.StringType(), T.BooleanType(), T.DateType()

SHOP_CUSTOMERS = _schema(
    ("id", _L), ("email", _S), ("first_name", _S), ("last_name", _S), ("phone", _S), ("city", _S),
    ("province", _S), ("country", _S), ("country_code", _S), ("orders_count", _L), ("total_spent", _L),
    ("accepts_marketing", _B), ("verified_email", _B), ("tax_exempt", _B), ("tags", _S),
    ("created_at", TS), ("updated_at", TS), ("_fivetran_synced", TS),
)

SHOP_ORDERS = _schema(
    ("id", _L), ("customer_id", _L), ("status", _S), ("financial_status", _S), ("fulfillment_status", _S),
    ("cancel_reason", _S), ("subtotal_price", MONEY), ("total_tax", MONEY), ("total_shipping_price_set", MONEY),
    ("total_price", MONEY), ("total_discounts", MONEY), ("total_line_items_price", MONEY),
    ("created_at", TS), ("updated_at", TS), ("cancelled_at", TS), ("closed_at", TS), ("_fivetran_synced", TS),
)

SHOP_ORDER_LINES = _schema(
    ("id", _L), ("order_id", _L), ("product_id", _L), ("variant_id", _L), ("title", _S), ("vendor", _S),
    ("sku", _S), ("quantity", _L), ("price", _L), ("total_discount", _L), ("fulfillment_status", _S),
    ("requires_shipping", _B), ("taxable", _B), ("_fivetran_synced", TS),
)

SHOP_PRODUCTS = _schema(
    ("id", _L), ("title", _S), ("vendor", _S), ("product_type", _S), ("handle", _S), ("status", _S),
    ("tags", _S), ("created_at", TS), ("updated_at", TS), ("published_at", TS), ("_fivetran_synced", TS),
)

PAY_CUSTOMERS = _schema(("id", _L), ("email", _S), ("name", _S), ("created", TS), ("_fivetran_synced", TS))

PAYMENTS = _schema(
    ("id", _L), ("customer_id", _L), ("invoice_id", _L), ("amount", _L), ("amount_refunded", _L),
    ("status", _S), ("created", TS), ("_fivetran_synced", TS),
)

INVOICES = _schema(
    ("id", _L), ("customer_id", _L), ("subscription_id", _L), ("amount_due", _L), ("amount_paid", _L),
    ("amount_remaining", _L), ("status", _S), ("currency", _S), ("created", TS), ("period_start", TS),
    ("period_end", TS), ("due_date", TS), ("paid_at", TS), ("_fivetran_synced", TS),
)

ERP_PRODUCTS = _schema(
    ("product_code", _S), ("product_id", _L), ("product_name", _S), ("category_code", _S),
    ("subcategory_code", _S), ("brand", _S), ("unit_cost", MONEY), ("unit_price", MONEY),
    ("weight_kg", T.DoubleType()), ("is_active", _B), ("created_date", TS), ("updated_date", TS),
    ("_batch_loaded_at", TS),
)

STOCK_SNAPSHOTS = _schema(
    ("warehouse_id", _L), ("product_code", _S), ("snapshot_date", _D), ("quantity_on_hand", _L),
    ("quantity_reserved", _L), ("reorder_point", _L), ("reorder_quantity", _L), ("unit_cost", MONEY),
    ("_batch_loaded_at", TS),
)

ERP_SUPPLIERS = _schema(
    ("supplier_id", _L), ("supplier_name", _S), ("country_code", _S), ("lead_time_days", _L),
    ("payment_terms_days", _L), ("is_active", _B), ("created_date", TS), ("_batch_loaded_at", TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_lines": SHOP_ORDER_LINES,
    "shop_products": SHOP_PRODUCTS,
    "pay_customers": PAY_CUSTOMERS,
    "payments": PAYMENTS,
    "invoices": INVOICES,
    "erp_products": ERP_PRODUCTS,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "erp_suppliers": ERP_SUPPLIERS,
}

# Load-time column of each source: the shop and payment loader stamps rows on
# write, the ERP delivers nightly batches.
LOAD_STAMP: dict[str, str] = {
    "shop_customers": "_fivetran_synced",
    "shop_orders": "_fivetran_synced",
    "shop_order_lines": "_fivetran_synced",
    "shop_products": "_fivetran_synced",
    "pay_customers": "_fivetran_synced",
    "payments": "_fivetran_synced",
    "invoices": "_fivetran_synced",
    "erp_products": "_batch_loaded_at",
    "stock_snapshots": "_batch_loaded_at",
    "erp_suppliers": "_batch_loaded_at",
}

# Natural key of each source; a key repeats once per delivered version.
NATURAL_KEY: dict[str, tuple[str, ...]] = {
    "shop_customers": ("id",),
    "shop_orders": ("id",),
    "shop_order_lines": ("id",),
    "shop_products": ("id",),
    "pay_customers": ("id",),
    "payments": ("id",),
    "invoices": ("id",),
    "erp_products": ("product_code",),
    "stock_snapshots": ("warehouse_id", "product_code", "snapshot_date"),
    "erp_suppliers": ("supplier_id",),
}

SHOP_AND_PAYMENT_TABLES = (
    "shop_customers", "shop_orders", "shop_order_lines", "shop_products",
    "pay_customers", "payments", "invoices",
)
ERP_TABLES = ("erp_products", "stock_snapshots", "erp_suppliers")

# Which supplier delivers which product, on what terms: one row per version of a link.
PRODUCT_SUPPLIERS = (
    "product_code string, supplier_id bigint, priority bigint, purchase_price decimal(18,2), min_order_quantity bigint, "
    "is_active boolean, created_date timestamp_ntz, updated_date timestamp_ntz, _batch_loaded_at timestamp_ntz")
