"""Chart tables computed straight from the raw lines of a data folder (nothing stored)."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import charts, reports
from tillroll.plans import sales, tables
from tillroll.plans.sql import CLEAN_LINES_CTE, money


def chart_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_monthly_revenue(sales.monthly_sales(spark, data_dir))


def chart_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_avg_order_value(sales.avg_order_value(spark, data_dir))


def chart_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_mom_growth(sales.mom_growth(spark, data_dir))


def chart_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_top_products(sales.top_products(spark, data_dir))


def chart_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_country_revenue(reports.country_sales(tables.facts(spark, data_dir)))


def chart_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_customer_count(reports.customer_count(tables.facts(spark, data_dir)))


def chart_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_top_customers(sales.top_customers(spark, data_dir))


_PERIOD = "lpad(CAST(Year AS VARCHAR), 4, '0') || '-' || lpad(CAST(Month AS VARCHAR), 2, '0')"
_MONTHLY = f"""WITH {CLEAN_LINES_CTE},
m AS (SELECT CAST(year(InvoiceTime) AS INT) AS Year, CAST(month(InvoiceTime) AS INT) AS Month,
             {money("Revenue")} AS TotalRevenue,
             {money("Revenue")} / count(DISTINCT InvoiceNo) AS AvgOrderValue
      FROM clean GROUP BY ALL)"""

CHART_MONTHLY_REVENUE_SQL = f"""{_MONTHLY}
SELECT {_PERIOD} AS Period, TotalRevenue, '£' || format('{{:,.0f}}', TotalRevenue) AS Label
FROM m ORDER BY Year NULLS FIRST, Month NULLS FIRST"""

CHART_AVG_ORDER_VALUE_SQL = f"""{_MONTHLY}
SELECT {_PERIOD} AS Period, AvgOrderValue, '£' || format('{{:,.2f}}', AvgOrderValue) AS Label
FROM m ORDER BY Year NULLS FIRST, Month NULLS FIRST"""

CHART_MOM_GROWTH_SQL = f"""{_MONTHLY},
g AS (SELECT Year, Month, (TotalRevenue - lag(TotalRevenue) OVER w)
                          / nullif(lag(TotalRevenue) OVER w, 0) * 100 AS MoM_Growth_Pct
      FROM m WINDOW w AS (ORDER BY Year NULLS FIRST, Month NULLS FIRST))
SELECT {_PERIOD} AS Period, MoM_Growth_Pct,
       CASE WHEN MoM_Growth_Pct >= 0 THEN 'up' ELSE 'down' END AS Direction,
       format('{{:.1f}}', MoM_Growth_Pct) || '%' AS Label
FROM g WHERE MoM_Growth_Pct IS NOT NULL ORDER BY Year NULLS FIRST, Month NULLS FIRST"""


def _bars_sql(key: str, measure_sql: str, measure: str, label: str) -> str:
    return f"""WITH {CLEAN_LINES_CTE},
a AS (SELECT {key}, {measure_sql} AS {measure} FROM clean GROUP BY ALL
      ORDER BY {measure} DESC NULLS LAST, {key} ASC NULLS LAST LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY {measure} ASC NULLS FIRST, {key} DESC NULLS FIRST) AS INT)
         AS Position, {key}, {measure}, {label} AS Label
FROM a ORDER BY Position"""


CHART_TOP_PRODUCTS_SQL = _bars_sql(
    "Description", money("Revenue"), "TotalRevenue", "'£' || format('{:,.0f}', TotalRevenue)"
)
CHART_COUNTRY_REVENUE_SQL = _bars_sql(
    "Country", money("Revenue"), "TotalRevenue", "'£' || format('{:,.0f}', TotalRevenue)"
)
CHART_CUSTOMER_COUNT_SQL = _bars_sql(
    "Country",
    "CAST(count(DISTINCT CustomerID) AS BIGINT)",
    "UniqueCustomers",
    "CAST(UniqueCustomers AS VARCHAR)",
)
CHART_TOP_CUSTOMERS_SQL = _bars_sql(
    "CustomerID", money("Revenue"), "TotalRevenue", "'£' || format('{:,.0f}', TotalRevenue)"
)
