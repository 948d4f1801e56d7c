import pytest

from tests.oracle import assert_matches
from tillroll.plans import sales

ORDERED = [
    (sales.monthly_sales, sales.MONTHLY_SALES_SQL),
    (sales.top_products, sales.TOP_PRODUCTS_SQL),
    (sales.country_sales, sales.COUNTRY_SALES_SQL),
    (sales.customer_count, sales.CUSTOMER_COUNT_SQL),
    (sales.avg_order_value, sales.AVG_ORDER_VALUE_SQL),
    (sales.top_customers, sales.TOP_CUSTOMERS_SQL),
    (sales.mom_growth, sales.MOM_GROWTH_SQL),
    (sales.product_revenue, sales.PRODUCT_REVENUE_SQL),
    (sales.customer_revenue, sales.CUSTOMER_REVENUE_SQL),
    (sales.stock_code_revenue, sales.STOCK_CODE_REVENUE_SQL),
    (sales.country_revenue_share, sales.COUNTRY_REVENUE_SHARE_SQL),
    (sales.rejection_counts, sales.REJECTION_COUNTS_SQL),
]
UNORDERED = [
    (sales.cleaning_audit, sales.CLEANING_AUDIT_SQL),
    (sales.report_reconciliation, sales.REPORT_RECONCILIATION_SQL),
    (sales.rejected_lines, sales.REJECTED_LINES_SQL),
    (sales.dedup_invoice_lines, sales.DEDUP_INVOICE_LINES_SQL),
    (sales.date_parse_failures, sales.DATE_PARSE_FAILURES_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_ordered_reports_match_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql, ordered=True)


@pytest.mark.parametrize("job,sql", UNORDERED, ids=[j.__name__ for j, _ in UNORDERED])
def test_reports_match_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql)


ALL = ORDERED + UNORDERED


@pytest.mark.parametrize("job,sql", ALL, ids=[j.__name__ for j, _ in ALL])
def test_reports_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)
