"""Compute prices from token amounts, which are digit strings in a token's smallest unit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, when

DEFAULT_DECIMALS = 18


def true_price(amount: Column, decimals: Column) -> Column:
    """Return amount / 10^decimals.

    Parsing it as scientific notation gives the nearest double for an amount of any length,
    whereas a decimal type would overflow and a division would round twice.
    """
    return concat(amount, lit("e-"), decimals.cast("string")).try_cast("double")


def loader_price(amount: Column, decimals: Column) -> Column:
    """Return the price using the stored sales' scaling convention, which is only correct for 18 decimals.

    An amount shorter than 18 digits is scaled as if the token had 18 decimals. Other amounts are
    scaled correctly, but yield null if the token has no decimals.
    """
    is_short = length(amount) < DEFAULT_DECIMALS
    return true_price(
        amount, when(is_short, DEFAULT_DECIMALS).when(decimals > 0, decimals)
    )
