"""Sales reports computed straight from the raw invoice lines of a data folder.

Each job cleans the lines on the fly (the three cleaning filters are pushed into the Parquet
scan, and only the columns a report needs are read) and returns the report, ordered.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, reports
from tillroll.plans import tables
from tillroll.plans.sql import CLEAN_LINES_CTE, money
from tillroll.sources.workspace import output_dir


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month over the clean lines."""
    return reports.monthly_sales(tables.facts(spark, data_dir))


MONTHLY_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(year(InvoiceTime) AS INT) AS Year, CAST(month(InvoiceTime) AS INT) AS Month,
       {money("Revenue")} AS TotalRevenue
FROM clean GROUP BY ALL ORDER BY Year NULLS FIRST, Month NULLS FIRST"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten descriptions with most revenue."""
    return reports.top_products(tables.facts(spark, data_dir))


TOP_PRODUCTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT Description, {money("Revenue")} AS TotalRevenue FROM clean GROUP BY ALL
ORDER BY TotalRevenue DESC NULLS LAST, Description ASC NULLS LAST LIMIT 10"""


def country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per country, largest first."""
    return reports.country_sales(tables.facts(spark, data_dir))


COUNTRY_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT Country, {money("Revenue")} AS TotalRevenue FROM clean GROUP BY ALL
ORDER BY TotalRevenue DESC NULLS LAST, Country ASC NULLS LAST"""


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers per country, largest first."""
    return reports.customer_count(tables.facts(spark, data_dir))


CUSTOMER_COUNT_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT Country, CAST(count(DISTINCT CustomerID) AS BIGINT) AS UniqueCustomers FROM clean
GROUP BY ALL ORDER BY UniqueCustomers DESC NULLS LAST, Country ASC NULLS LAST"""


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value per calendar month."""
    return reports.avg_order_value(tables.facts(spark, data_dir))


AVG_ORDER_VALUE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(year(InvoiceTime) AS INT) AS Year, CAST(month(InvoiceTime) AS INT) AS Month,
       {money("Revenue")} / count(DISTINCT InvoiceNo) AS AvgOrderValue
FROM clean GROUP BY ALL ORDER BY Year NULLS FIRST, Month NULLS FIRST"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with most revenue."""
    return reports.top_customers(tables.facts(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CustomerID, {money("Revenue")} AS TotalRevenue FROM clean GROUP BY ALL
ORDER BY TotalRevenue DESC NULLS LAST, CustomerID ASC NULLS LAST LIMIT 10"""


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of the monthly revenue rows."""
    return reports.mom_growth(monthly_sales(spark, data_dir))


MOM_GROWTH_SQL = f"""WITH {CLEAN_LINES_CTE},
m AS (SELECT CAST(year(InvoiceTime) AS INT) AS Year, CAST(month(InvoiceTime) AS INT) AS Month,
             {money("Revenue")} AS TotalRevenue FROM clean GROUP BY ALL)
SELECT Year, Month, TotalRevenue,
       (TotalRevenue - lag(TotalRevenue) OVER w) / nullif(lag(TotalRevenue) OVER w, 0) * 100
         AS MoM_Growth_Pct
FROM m WINDOW w AS (ORDER BY Year NULLS FIRST, Month NULLS FIRST)
ORDER BY Year NULLS FIRST, Month NULLS FIRST"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clean line counts in one row."""
    return cleaning.cleaning_audit(tables.invoice_lines(spark, data_dir))


CLEANING_AUDIT_SQL = """SELECT CAST(count(*) AS BIGINT) AS RawRows,
  CAST(count_if(InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C') AND Quantity > 0
                AND CustomerID IS NOT NULL) AS BIGINT) AS CleanRows
FROM invoice_lines"""


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and lines for every description."""
    return reports.product_revenue(tables.facts(spark, data_dir))


PRODUCT_REVENUE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT Description, {money("Revenue")} AS TotalRevenue, CAST(sum(Quantity) AS BIGINT) AS Units,
       CAST(count(*) AS BIGINT) AS Lines
FROM clean GROUP BY ALL ORDER BY TotalRevenue DESC NULLS LAST, Description ASC NULLS LAST"""


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, invoices and lines for every customer."""
    return reports.customer_revenue(tables.facts(spark, data_dir))


CUSTOMER_REVENUE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CustomerID, {money("Revenue")} AS TotalRevenue,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Invoices, CAST(count(*) AS BIGINT) AS Lines
FROM clean GROUP BY ALL ORDER BY TotalRevenue DESC NULLS LAST, CustomerID ASC NULLS LAST"""


def stock_code_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines and distinct descriptions per stock code."""
    return reports.stock_code_revenue(tables.facts(spark, data_dir))


STOCK_CODE_REVENUE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT StockCode, {money("Revenue")} AS TotalRevenue, CAST(count(*) AS BIGINT) AS Lines,
       CAST(count(DISTINCT Description) AS BIGINT) AS Descriptions
FROM clean GROUP BY ALL ORDER BY TotalRevenue DESC NULLS LAST, StockCode ASC NULLS LAST"""


def country_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's share of revenue and the running share."""
    return reports.country_revenue_share(country_sales(spark, data_dir))


COUNTRY_REVENUE_SHARE_SQL = f"""WITH {CLEAN_LINES_CTE},
c AS (SELECT Country, {money("Revenue")} AS TotalRevenue FROM clean GROUP BY ALL),
s AS (SELECT Country, TotalRevenue,
             TotalRevenue / nullif(sum(TotalRevenue) OVER (), 0) * 100 AS SharePct FROM c)
SELECT Country, TotalRevenue, SharePct,
       sum(SharePct) OVER (ORDER BY TotalRevenue DESC NULLS LAST, Country ASC NULLS LAST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CumulativePct
FROM s ORDER BY TotalRevenue DESC NULLS LAST, Country ASC NULLS LAST"""


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of four revenue breakdowns, invoices and clean lines, in one row."""
    return reports.report_reconciliation(tables.facts(spark, data_dir))


REPORT_RECONCILIATION_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT {money("Revenue")} AS MonthlyTotal, {money("Revenue")} AS CountryTotal,
       {money("Revenue")} AS ProductTotal, {money("Revenue")} AS CustomerTotal,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Invoices, CAST(count(*) AS BIGINT) AS CleanRows
FROM clean"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw lines cleaning drops, each with the first rule it fails.

    The rows replace the data folder's quarantine table and are returned as read back from it.
    """
    path = output_dir(spark, data_dir, "quarantine")
    cleaning.rejected_lines(tables.invoice_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


REJECTION_REASON_SQL = """CASE WHEN InvoiceNo IS NULL THEN 'no_invoice'
     WHEN starts_with(InvoiceNo, 'C') THEN 'cancelled'
     WHEN Quantity IS NULL OR Quantity <= 0 THEN 'bad_quantity'
     WHEN CustomerID IS NULL THEN 'no_customer' END"""

REJECTED_LINES_SQL = f"""SELECT * FROM (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
         {REJECTION_REASON_SQL} AS Reason FROM invoice_lines) WHERE Reason IS NOT NULL"""


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped lines and their raw value per cleaning rule."""
    return cleaning.rejection_counts(tables.invoice_lines(spark, data_dir))


REJECTION_COUNTS_SQL = f"""SELECT Reason, CAST(count(*) AS BIGINT) AS Rows,
       {money("Quantity * UnitPrice")} AS RawValue
FROM ({REJECTED_LINES_SQL}) GROUP BY Reason ORDER BY Reason"""


def dedup_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw lines with their number of copies."""
    return cleaning.dedup_lines(tables.invoice_lines(spark, data_dir))


DEDUP_INVOICE_LINES_SQL = """SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
       UnitPrice, CustomerID, Country, CAST(count(*) AS BIGINT) AS Copies
FROM invoice_lines GROUP BY ALL"""


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts of clean lines the date rule cannot read."""
    return cleaning.date_parse_failures(tables.clean_raw(spark, data_dir))


DATE_PARSE_FAILURES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT DateText AS InvoiceDate, CAST(count(*) AS BIGINT) AS Lines, {money("Revenue")} AS Revenue
FROM clean WHERE InvoiceTime IS NULL GROUP BY ALL"""
