"""Physical plan shapes the jobs rely on at scale."""

import re

from tillroll.operators import feed
from tillroll.plans import calendar, catalog, customers, sales, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filters_reach_the_scan_and_columns_are_pruned(spark, data_dir):
    plan = _plan(sales.top_products(spark, data_dir))
    assert "PushedFilters: [IsNotNull(Quantity), IsNotNull(InvoiceNo), Not(StringStartsWith(InvoiceNo,C))" in plan
    assert "ReadSchema: struct<InvoiceNo:string,Description:string,Quantity:int,UnitPrice:double,CustomerID:string>" in plan


def test_top_k_is_not_a_full_sort(spark, data_dir):
    plan = _plan(sales.top_customers(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "limit=10" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, data_dir):
    lines = _plan(customers.top_customers_by_country(spark, data_dir)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(Country" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    final = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Final" in line)
    # Printed top-down: the final limit is above the exchange, the partial one below it.
    assert final < exchange < partial


def test_catalogue_join_is_broadcast_and_lines_are_aggregated_first(spark, data_dir):
    plan = _plan(catalog.category_monthly_sales(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_sum" in plan[join_at:]


def test_windows_run_on_aggregated_rows(spark, data_dir):
    plan = _plan(calendar.rolling_30day_revenue(spark, data_dir))
    window_at = plan.index("Window [")
    assert "HashAggregate" in plan[window_at:]


def test_feed_parsing_stays_short_enough_to_be_compiled(spark, data_dir):
    facts = feed.feed_facts(feed.parse_lines(tables.line_files(spark, data_dir)), ["file_name"])
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", facts._jdf.queryExecution().explainString(mode))
    # The JVM interprets methods of more than 8,000 bytes.
    assert sizes and max(map(int, sizes)) < 8000


def test_repeated_lines_are_counted_after_the_shuffle(spark, data_dir):
    below = _plan(sales.dedup_invoice_lines(spark, data_dir)).split("Exchange hashpartitioning")
    assert len(below) == 2 and "Aggregate" not in below[1]


def test_baskets_are_counted_after_the_shuffle(spark, data_dir):
    below = _plan(customers.basket_size_by_month(spark, data_dir)).split("Exchange hashpartitioning")
    assert "Aggregate" not in below[-1]
