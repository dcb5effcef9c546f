"""starmart: a Spark-native sales warehouse for a small web shop.

It lands raw user, product and cart feeds, checks every landing against the
warehouse's rules, sets bad rows aside, and loads a star schema (user, product
and date dimensions around a sales fact) with stable surrogate keys. Revenue
reports, data-quality reports, exports and streaming loads sit on top.
"""

__all__ = ["schemas"]
