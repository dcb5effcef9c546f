"""Declared schemas of the raw feeds and the warehouse tables.

Every reader passes one of these schemas; nothing is inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Money as the warehouse stores it, and unit prices as the feeds deliver them.
MONEY = DecimalType(10, 2)
RAW_PRICE = DecimalType(18, 6)
SUM_MONEY = DecimalType(38, 2)

# Column length limits of the warehouse tables (VARCHAR sizes).
EMAIL_MAX = 255
USERNAME_MAX = 100
CITY_MAX = 100
TITLE_MAX = 255

GEOLOCATION = StructType([StructField("lat", StringType()), StructField("long", StringType())])

ADDRESS = StructType(
    [
        StructField("city", StringType()),
        StructField("street", StringType()),
        StructField("number", IntegerType()),
        StructField("zipcode", StringType()),
        StructField("geolocation", GEOLOCATION),
    ]
)

RAW_USERS = StructType(
    [
        StructField("id", LongType()),
        StructField("email", StringType()),
        StructField("username", StringType()),
        StructField(
            "name",
            StructType([StructField("firstname", StringType()), StructField("lastname", StringType())]),
        ),
        StructField("address", ADDRESS),
        StructField("phone", StringType()),
        StructField("batch_seq", IntegerType()),
        StructField("ord", LongType()),
    ]
)

RAW_PRODUCTS = StructType(
    [
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("price", RAW_PRICE),
        StructField("description", StringType()),
        StructField("category", StringType()),
        StructField("image", StringType()),
        StructField(
            "rating", StructType([StructField("rate", DoubleType()), StructField("count", IntegerType())])
        ),
        StructField("batch_seq", IntegerType()),
        StructField("ord", LongType()),
    ]
)

CART_LINE = StructType([StructField("productId", LongType()), StructField("quantity", IntegerType())])

RAW_CARTS = StructType(
    [
        StructField("id", LongType()),
        StructField("userId", LongType()),
        StructField("date", StringType()),
        StructField("products", ArrayType(CART_LINE)),
        StructField("batch_seq", IntegerType()),
        StructField("ord", LongType()),
    ]
)

API_RESPONSES = StructType(
    [
        StructField("seq", LongType()),
        StructField("endpoint", StringType()),
        StructField("url", StringType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)

ROSTER_RESPONSES = StructType(
    [
        StructField("seq", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

CREW = StructType([StructField("name", StringType()), StructField("craft", StringType())])

# Warehouse tables.
DIM_USERS = StructType(
    [
        StructField("user_key", LongType()),
        StructField("user_id", LongType()),
        StructField("email", StringType()),
        StructField("username", StringType()),
        StructField("city", StringType()),
    ]
)

DIM_PRODUCTS = StructType(
    [
        StructField("product_key", LongType()),
        StructField("product_id", LongType()),
        StructField("title", StringType()),
        StructField("category", StringType()),
        StructField("price", MONEY),
    ]
)

DIM_DATE = StructType(
    [
        StructField("date_key", IntegerType()),
        StructField("full_date", DateType()),
        StructField("day", IntegerType()),
        StructField("month", IntegerType()),
        StructField("year", IntegerType()),
    ]
)

FACT_SALES = StructType(
    [
        StructField("sales_key", LongType()),
        StructField("batch_id", IntegerType()),
        StructField("user_key", LongType()),
        StructField("product_key", LongType()),
        StructField("date_key", IntegerType()),
        StructField("quantity", IntegerType()),
        StructField("total_price", MONEY),
    ]
)

VIOLATIONS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("ord", LongType()),
        StructField("batch_seq", IntegerType()),
        StructField("rule", StringType()),
    ]
)

STAR_TABLES = {
    "dim_users": DIM_USERS,
    "dim_products": DIM_PRODUCTS,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}
