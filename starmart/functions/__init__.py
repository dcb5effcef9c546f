"""Column expressions shared by the jobs; all are built-in Spark functions."""

from starmart.functions.dates import date_key, date_prefix, full_date, is_iso_date
from starmart.functions.money import fits_money, line_total, to_money

__all__ = [
    "date_key",
    "date_prefix",
    "full_date",
    "is_iso_date",
    "fits_money",
    "line_total",
    "to_money",
]
