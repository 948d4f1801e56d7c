import pytest

from tests.oracle import assert_matches
from tillroll.plans import charts

CASES = [
    (charts.chart_monthly_revenue, charts.CHART_MONTHLY_REVENUE_SQL),
    (charts.chart_avg_order_value, charts.CHART_AVG_ORDER_VALUE_SQL),
    (charts.chart_mom_growth, charts.CHART_MOM_GROWTH_SQL),
    (charts.chart_top_products, charts.CHART_TOP_PRODUCTS_SQL),
    (charts.chart_country_revenue, charts.CHART_COUNTRY_REVENUE_SQL),
    (charts.chart_customer_count, charts.CHART_CUSTOMER_COUNT_SQL),
    (charts.chart_top_customers, charts.CHART_TOP_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_chart_tables_match_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql, ordered=True)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_chart_tables_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql, ordered=True)
