import pytest

from tests.oracle import assert_matches
from tillroll.plans import calendar, catalog, customers

CASES = [
    (customers.rfm_scores, customers.RFM_SCORES_SQL),
    (customers.rfm_segments, customers.RFM_SEGMENTS_SQL),
    (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    (customers.new_vs_returning_revenue, customers.NEW_VS_RETURNING_REVENUE_SQL),
    (customers.purchase_gaps, customers.PURCHASE_GAPS_SQL),
    (customers.customer_country_conflicts, customers.CUSTOMER_COUNTRY_CONFLICTS_SQL),
    (customers.top_customers_by_country, customers.TOP_CUSTOMERS_BY_COUNTRY_SQL),
    (customers.top_products_by_country, customers.TOP_PRODUCTS_BY_COUNTRY_SQL),
    (customers.invoice_totals, customers.INVOICE_TOTALS_SQL),
    (customers.basket_size_by_month, customers.BASKET_SIZE_BY_MONTH_SQL),
    (calendar.country_monthly_sales, calendar.COUNTRY_MONTHLY_SALES_SQL),
    (calendar.mom_growth_by_country, calendar.MOM_GROWTH_BY_COUNTRY_SQL),
    (calendar.year_over_year_growth, calendar.YEAR_OVER_YEAR_GROWTH_SQL),
    (calendar.rolling_30day_revenue, calendar.ROLLING_30DAY_REVENUE_SQL),
    (calendar.daily_sales, calendar.DAILY_SALES_SQL),
    (calendar.weekday_hour_sales, calendar.WEEKDAY_HOUR_SALES_SQL),
    (calendar.product_monthly_sales, calendar.PRODUCT_MONTHLY_SALES_SQL),
    (calendar.net_monthly_revenue, calendar.NET_MONTHLY_REVENUE_SQL),
    (calendar.cancellation_rates, calendar.CANCELLATION_RATES_SQL),
    (calendar.returns_by_product, calendar.RETURNS_BY_PRODUCT_SQL),
    (calendar.revenue_change_drivers, calendar.REVENUE_CHANGE_DRIVERS_SQL),
    (catalog.orphan_customers, catalog.ORPHAN_CUSTOMERS_SQL),
    (catalog.segment_monthly_sales, catalog.SEGMENT_MONTHLY_SALES_SQL),
    (catalog.category_monthly_sales, catalog.CATEGORY_MONTHLY_SALES_SQL),
    (catalog.catalog_product_revenue, catalog.CATALOG_PRODUCT_REVENUE_SQL),
    (catalog.price_outliers, catalog.PRICE_OUTLIERS_SQL),
    (catalog.description_variants, catalog.DESCRIPTION_VARIANTS_SQL),
    (catalog.account_country_mismatch, catalog.ACCOUNT_COUNTRY_MISMATCH_SQL),
    (catalog.unknown_stock_codes, catalog.UNKNOWN_STOCK_CODES_SQL),
    (catalog.customer_lifetime_value, catalog.CUSTOMER_LIFETIME_VALUE_SQL),
    (catalog.price_changes, catalog.PRICE_CHANGES_SQL),
    (customers.repurchase_training_set, customers.REPURCHASE_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_analytics_match_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_analytics_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)
