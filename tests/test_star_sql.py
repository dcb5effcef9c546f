"""Each star job equals its plain-SQL statement run on DuckDB over the same raw feeds."""

from __future__ import annotations

import pytest

from conftest import data_dir
from oracle import diff, duck, rows_of_duck, rows_of_spark
from starmart import jobs
from starmart.plans import star_sql

CHECKED = {
    "landing_violations": star_sql.LANDING_VIOLATIONS,
    "violation_summary": star_sql.VIOLATION_SUMMARY,
    "set_aside_carts": star_sql.SET_ASIDE_CARTS,
    "build_dim_users": star_sql.BUILD_DIM_USERS,
    "build_dim_products": star_sql.BUILD_DIM_PRODUCTS,
    "build_dim_date": star_sql.BUILD_DIM_DATE,
    "dim_users_as_of_landing": star_sql.DIM_USERS_AS_OF_LANDING,
    "dim_products_as_of_landing": star_sql.DIM_PRODUCTS_AS_OF_LANDING,
    "star_join": star_sql.STAR_JOIN,
    "total_revenue": star_sql.TOTAL_REVENUE,
    "revenue_trend": star_sql.REVENUE_TREND,
    "monthly_performance": star_sql.MONTHLY_PERFORMANCE,
    "revenue_by_category": star_sql.REVENUE_BY_CATEGORY,
    "revenue_by_city": star_sql.REVENUE_BY_CITY,
    "customer_purchase_distribution": star_sql.CUSTOMER_PURCHASE_DISTRIBUTION,
    "revenue_seasonality": star_sql.REVENUE_SEASONALITY,
    "revenue_growth": star_sql.REVENUE_GROWTH,
    "top_products": star_sql.TOP_PRODUCTS,
    "top_products_by_revenue": star_sql.TOP_PRODUCTS_BY_REVENUE,
    "top_customers": star_sql.TOP_CUSTOMERS,
    "slice_sales": star_sql.SLICE_SALES,
    "revenue_by_category_month": star_sql.REVENUE_BY_CATEGORY_MONTH,
    "revenue_by_city_category": star_sql.REVENUE_BY_CITY_CATEGORY,
    "revenue_by_weekday": star_sql.REVENUE_BY_WEEKDAY,
    "average_line_value_by_category": star_sql.AVERAGE_LINE_VALUE_BY_CATEGORY,
    "average_order_value": star_sql.AVERAGE_ORDER_VALUE,
    "cohort_retention": star_sql.COHORT_RETENTION,
    "products_bought_together": star_sql.PRODUCTS_BOUGHT_TOGETHER,
    "sales_as_sold": star_sql.SALES_AS_SOLD,
    "top_products_per_category": star_sql.TOP_PRODUCTS_PER_CATEGORY,
    "top_customers_per_city": star_sql.TOP_CUSTOMERS_PER_CITY,
    "revenue_by_landing": star_sql.REVENUE_BY_LANDING,
    "buyers_per_month": star_sql.BUYERS_PER_MONTH,
    "cumulative_revenue": star_sql.CUMULATIVE_REVENUE,
    "customer_monthly_revenue": star_sql.CUSTOMER_MONTHLY_REVENUE,
    "category_share_by_month": star_sql.CATEGORY_SHARE_BY_MONTH,
    "quantity_anomalies": star_sql.QUANTITY_ANOMALIES,
    "late_sales": star_sql.LATE_SALES,
    "unsold_products": star_sql.UNSOLD_PRODUCTS,
    "landing_price_list": star_sql.LANDING_PRICE_LIST,
    "product_price_changes": star_sql.PRODUCT_PRICE_CHANGES,
    "category_variants": star_sql.CATEGORY_VARIANTS,
    "stage_users": star_sql.STAGE_USERS,
    "stage_products": star_sql.STAGE_PRODUCTS,
    "stage_fact_sales": star_sql.STAGE_FACT_SALES,
    "stage_dates": star_sql.STAGE_DATES,
    "cart_lines": star_sql.CART_LINES,
    "redelivered_carts": star_sql.REDELIVERED_CARTS,
    "repeated_cart_lines": star_sql.REPEATED_CART_LINES,
    "user_changes_per_landing": star_sql.USER_CHANGES_PER_LANDING,
    "product_changes_per_landing": star_sql.PRODUCT_CHANGES_PER_LANDING,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_sql(spark, folder, name):
    path = data_dir(folder)
    got = rows_of_spark(getattr(jobs, name)(spark, path))
    want = rows_of_duck(duck(path), CHECKED[name])
    assert got == want, diff(got, want)
