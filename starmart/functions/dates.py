"""Cart dates: the order time arrives as text and only its day matters.

The day is the first ten characters read as ``yyyy-MM-dd``; the time and any
zone offset are dropped, not converted, so ``2024-02-29T23:30:00-05:00`` is
29 February whatever the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def date_prefix(text: Column) -> Column:
    """The first ten characters of an order-time text."""
    return F.substring(text, 1, 10)


def full_date(text: Column) -> Column:
    """The calendar day of an order-time text, or null when it is not a real ``yyyy-MM-dd`` day."""
    prefix = date_prefix(text)
    return F.when(prefix.rlike(ISO_DAY), F.try_to_date(prefix, "yyyy-MM-dd"))


def is_iso_date(text: Column) -> Column:
    """True when the text starts with a real day written ``yyyy-MM-dd`` with two-digit month and day."""
    return F.coalesce(full_date(text).isNotNull(), F.lit(False))


def date_key(day: Column) -> Column:
    """The ``yyyyMMdd`` integer key of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
