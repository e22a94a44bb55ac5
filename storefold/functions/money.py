"""Exact money arithmetic.

Amounts stay decimal (or integer cents) end to end; nothing passes through a
binary double before the final select, so sums and rounding are exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefold.sources.schemas import MONEY

_CENT = Decimal("0.01")


def money(c: Column | str) -> Column:
    """Cast to the warehouse money type, ``decimal(18,2)``."""
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY)


def cents_to_units(c: Column | str) -> Column:
    """Integer cents to currency units, exact to the cent; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.cast("decimal(18,0)") * F.lit(_CENT)).cast(MONEY)


def line_net_cents(quantity: Column | str, price: Column | str, discount: Column | str) -> Column:
    """Net amount of an order line in cents: quantity × unit price − line discount."""
    q, p, d = (F.col(x) if isinstance(x, str) else x for x in (quantity, price, discount))
    return q * p - d


def sum_money(c: Column | str) -> Column:
    """Exact sum of a money column, back in the money type (NULL if every value is NULL)."""
    return money(F.sum(c))


def mean_as_double(c: Column | str) -> Column:
    """Mean of a money column: the exact decimal sum over the non-NULL count, as a double."""
    return F.sum(c).cast("double") / F.count(c)


def percent_of(part: Column, whole: Column) -> Column:
    """``part × 100 / whole`` of two money columns, rounded half away from zero to 2 places.

    Computed on integer cents so no intermediate rounding can flip the last
    digit; NULL when ``whole`` is 0 or NULL.
    """
    part_cents = (part * 100).cast("decimal(38,0)")
    whole_cents = (whole * 100).cast("decimal(38,0)")
    hundredths = _round_ratio(part_cents * 10000, whole_cents)
    return (hundredths.cast("decimal(38,0)") * F.lit(_CENT)).cast(MONEY)


def _round_ratio(n: Column, d: Column) -> Column:
    # floor((2|n| + |d|) / (2|d|)) with the sign of n/d, on exact decimals
    q = F.floor((F.abs(n) * 2 + F.abs(d)) / (F.abs(d) * 2))
    return F.when(d != 0, q * F.signum(n) * F.signum(d))


def normalize_money(df, cols, precision: int = 2):
    """Convert integer-cent columns of ``df`` to currency units in place, rounded half up to ``precision`` places."""
    return df.withColumns({c: F.round(cents_to_units(c), precision).cast(MONEY) for c in cols})
