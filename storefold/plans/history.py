"""Type-2 histories of customers and products, and the questions asked of them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.dates import ts_literal, wall_hour
from storefold.operators.history import scd2_apply, scd2_replay
from storefold.operators.ordered import neighbour

CUSTOMER_ATTRS = ["email", "full_name", "country_code"]
PRODUCT_ATTRS = ["product_name", "category_code", "unit_cost", "list_price", "is_active"]


def customer_history_input(shop_customers: DataFrame) -> DataFrame:
    """The customer log shaped for history: key, tracked attributes, change and load times."""
    return shop_customers.select(
        F.col("id").alias("customer_id"), F.lower("email").alias("email"),
        F.trim(F.concat("first_name", F.lit(" "), "last_name")).alias("full_name"),
        "country_code", F.col("updated_at").alias("changed_at"), F.col("_fivetran_synced").alias("loaded_at"))


def product_history_input(erp_products: DataFrame) -> DataFrame:
    """The ERP product log shaped for history."""
    return erp_products.select(
        "product_code", "product_name", "category_code", "unit_cost", F.col("unit_price").alias("list_price"),
        "is_active", F.col("updated_date").alias("changed_at"), F.col("_batch_loaded_at").alias("loaded_at"))


def scd2_customers(shop_customers: DataFrame) -> DataFrame:
    """Versions of each shop customer's e-mail, full name and country, replayed from every load."""
    return replay_customers(customer_history_input(shop_customers))


def replay_customers(changes: DataFrame) -> DataFrame:
    """Versions of each customer from rows of ``customer_history_input``."""
    return scd2_replay(changes, "customer_id", "changed_at", "loaded_at", CUSTOMER_ATTRS)


def scd2_products(erp_products: DataFrame) -> DataFrame:
    """Versions of each ERP product's name, category, cost, price and active flag."""
    return scd2_replay(product_history_input(erp_products), "product_code", "changed_at", "loaded_at",
                       PRODUCT_ATTRS)


def apply_customer_loads(history: DataFrame, shop_customers_batch: DataFrame) -> DataFrame:
    """Extend a stored customer history with later loads of the customer log."""
    return scd2_apply(history, customer_history_input(shop_customers_batch), "customer_id", "changed_at",
                      "loaded_at", CUSTOMER_ATTRS)


def apply_product_loads(history: DataFrame, erp_products_batch: DataFrame) -> DataFrame:
    """Extend a stored product history with later ERP batches."""
    return scd2_apply(history, product_history_input(erp_products_batch), "product_code", "changed_at",
                      "loaded_at", PRODUCT_ATTRS)


def price_history(product_history: DataFrame) -> DataFrame:
    """Every version whose list price or unit cost differs from the previous version's.

    The previous version is found chunk by chunk (hours of ``valid_from``), so
    a product with a very long history is not sorted in one task.
    """
    chunked = product_history.withColumn("__hour", wall_hour("valid_from"))
    with_prev = neighbour(chunked, ["product_code"], "__hour", "valid_from",
                          ["list_price", "unit_cost", "valid_from"], "__prev_")
    changed = (~F.col("__prev_list_price").eqNullSafe(F.col("list_price"))) | \
              (~F.col("__prev_unit_cost").eqNullSafe(F.col("unit_cost")))
    return with_prev.where(F.col("__prev_valid_from").isNotNull() & changed).select(
        "product_code", F.col("valid_from").alias("changed_at"),
        F.col("__prev_list_price").alias("old_list_price"), F.col("list_price").alias("new_list_price"),
        F.col("__prev_unit_cost").alias("old_unit_cost"), F.col("unit_cost").alias("new_unit_cost"))


def valid_at(history: DataFrame, at: str | datetime | Column) -> DataFrame:
    """The version of every key valid at instant ``at`` (half-open intervals)."""
    t = at if isinstance(at, Column) else ts_literal(at)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def products_as_of(product_history: DataFrame, at: str | datetime) -> DataFrame:
    """Product master as it stood at ``at``."""
    return valid_at(product_history, at).select(
        "product_code", "product_name", "category_code", "unit_cost", "list_price", "is_active",
        "valid_from", "valid_to")


def customers_as_of(customer_history: DataFrame, at: str | datetime) -> DataFrame:
    """Customer attributes as they stood at ``at``."""
    return valid_at(customer_history, at).select(
        "customer_id", "email", "full_name", "country_code", "valid_from", "valid_to")
