"""Exact money arithmetic: multiply unrounded prices, then round half up to cents once."""

from pyspark.sql import Column

from starmart.schemas import MONEY


def line_total(price: Column, quantity: Column) -> Column:
    """Unit price times quantity in exact decimal arithmetic, not yet rounded."""
    return price * quantity.cast("decimal(10,0)")


def to_money(amount: Column) -> Column:
    """Round half up to cents into the warehouse's ``decimal(10,2)``; null when it does not fit."""
    return amount.try_cast(MONEY)


def fits_money(amount: Column) -> Column:
    """True when a non-null amount, rounded half up to cents, has at most eight integer digits."""
    return amount.isNull() | amount.try_cast(MONEY).isNotNull()
