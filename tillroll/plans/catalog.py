"""Jobs that join the lines of a data folder with the account master and the product catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import catalog, names
from tillroll.plans import tables
from tillroll.plans.sql import CLEAN_LINES_CTE, YEAR_MONTH, money


def orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.orphan_customers(tables.facts(spark, data_dir), tables.customer_accounts(spark, data_dir))


ORPHAN_CUSTOMERS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CustomerID, CAST(count(*) AS BIGINT) AS Lines, {money("Revenue")} AS Revenue FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM customer_accounts a WHERE a.CustomerID = c.CustomerID)
GROUP BY CustomerID"""


def segment_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.segment_monthly_sales(
        tables.facts(spark, data_dir), tables.customer_accounts(spark, data_dir)
    )


SEGMENT_MONTHLY_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT a.segment, {YEAR_MONTH}, {money("Revenue")} AS TotalRevenue,
       CAST(count(DISTINCT c.CustomerID) AS BIGINT) AS Customers,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Invoices
FROM clean c LEFT JOIN customer_accounts a ON a.CustomerID = c.CustomerID GROUP BY ALL
ORDER BY segment NULLS LAST, Year NULLS FIRST, Month NULLS FIRST"""


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.category_monthly_sales(tables.facts(spark, data_dir), tables.stock_catalog(spark, data_dir))


CATEGORY_MONTHLY_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT s.category, {YEAR_MONTH}, {money("Revenue")} AS TotalRevenue,
       CAST(sum(Quantity) AS BIGINT) AS Units
FROM clean c LEFT JOIN stock_catalog s ON s.StockCode = c.StockCode GROUP BY ALL
ORDER BY category NULLS LAST, Year NULLS FIRST, Month NULLS FIRST"""


def catalog_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_product_revenue(tables.facts(spark, data_dir), tables.stock_catalog(spark, data_dir))


CATALOG_PRODUCT_REVENUE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT c.StockCode, s.Description AS CatalogDescription, {money("Revenue")} AS TotalRevenue,
       CAST(sum(Quantity) AS BIGINT) AS Units,
       CAST(count(DISTINCT c.Description) AS BIGINT) AS LineDescriptions
FROM clean c LEFT JOIN stock_catalog s ON s.StockCode = c.StockCode
GROUP BY c.StockCode, s.Description ORDER BY TotalRevenue DESC NULLS LAST, StockCode ASC NULLS LAST"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.price_outliers(tables.clean_raw(spark, data_dir), tables.stock_catalog(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT InvoiceNo, c.StockCode, c.Description, Quantity, DateText AS InvoiceDate, UnitPrice,
       CustomerID, Country, s.list_price, UnitPrice / s.list_price AS PriceRatio
FROM clean c JOIN stock_catalog s ON s.StockCode = c.StockCode
WHERE s.list_price > 0 AND UnitPrice IS NOT NULL AND abs(UnitPrice - s.list_price) > 0.5 * s.list_price"""


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.description_variants(tables.invoice_lines(spark, data_dir))


DESCRIPTION_VARIANTS_SQL = """SELECT StockCode, CAST(count(DISTINCT Description) AS BIGINT) AS Variants,
       list_sort(list(DISTINCT Description)) AS DescriptionList, CAST(count(*) AS BIGINT) AS Lines
FROM invoice_lines WHERE StockCode IS NOT NULL AND Description IS NOT NULL
GROUP BY StockCode HAVING count(DISTINCT Description) >= 2"""


def account_country_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.account_country_mismatch(
        tables.facts(spark, data_dir), tables.customer_accounts(spark, data_dir)
    )


ACCOUNT_COUNTRY_MISMATCH_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT c.CustomerID, a.Country AS AccountCountry, c.Country AS LineCountry,
       CAST(count(*) AS BIGINT) AS Lines, {money("Revenue")} AS Revenue
FROM clean c JOIN customer_accounts a ON a.CustomerID = c.CustomerID
WHERE a.Country IS NOT NULL AND c.Country IS NOT NULL AND a.Country <> c.Country GROUP BY ALL"""


def unknown_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.unknown_stock_codes(tables.facts(spark, data_dir), tables.stock_catalog(spark, data_dir))


UNKNOWN_STOCK_CODES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT StockCode, CAST(count(*) AS BIGINT) AS Lines, {money("Revenue")} AS Revenue,
       CAST(count(DISTINCT Description) AS BIGINT) AS Descriptions
FROM clean c WHERE NOT EXISTS (SELECT 1 FROM stock_catalog s WHERE s.StockCode = c.StockCode)
GROUP BY StockCode"""


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue to date, span, active months and rank within segment per customer."""
    return catalog.customer_lifetime_value(
        tables.facts(spark, data_dir), tables.customer_accounts(spark, data_dir)
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {CLEAN_LINES_CTE},
p AS (SELECT c.CustomerID, a.segment, {money("Revenue")} AS TotalRevenue,
             min(CAST(InvoiceTime AS DATE)) AS FirstPurchase, max(CAST(InvoiceTime AS DATE)) AS LastPurchase,
             CAST(count(DISTINCT year(InvoiceTime) * 12 + month(InvoiceTime)) AS BIGINT) AS ActiveMonths
      FROM clean c LEFT JOIN customer_accounts a ON a.CustomerID = c.CustomerID GROUP BY ALL)
SELECT CustomerID, segment, TotalRevenue, FirstPurchase, LastPurchase, ActiveMonths,
       TotalRevenue / nullif(ActiveMonths, 0) AS AvgMonthlyRevenue,
       CAST(row_number() OVER (PARTITION BY segment ORDER BY TotalRevenue DESC NULLS LAST, CustomerID)
            AS INT) AS SegmentRank
FROM p"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a stock code's modal unit price changed from its previous month."""
    return catalog.price_changes(tables.facts(spark, data_dir))


PRICE_CHANGES_SQL = f"""WITH {CLEAN_LINES_CTE},
c AS (SELECT StockCode, CAST(year(InvoiceTime) AS INT) AS Year, CAST(month(InvoiceTime) AS INT) AS Month,
             UnitPrice, count(*) AS lines
      FROM clean WHERE InvoiceTime IS NOT NULL AND UnitPrice IS NOT NULL GROUP BY ALL),
m AS (SELECT StockCode, Year, Month, UnitPrice AS ModalPrice FROM (
        SELECT *, row_number() OVER (PARTITION BY StockCode, Year, Month ORDER BY lines DESC, UnitPrice)
          AS rn FROM c) WHERE rn = 1),
l AS (SELECT *, lag(ModalPrice) OVER (PARTITION BY StockCode ORDER BY Year, Month) AS PrevModalPrice FROM m)
SELECT StockCode, Year, Month, PrevModalPrice, ModalPrice,
       (ModalPrice - PrevModalPrice) / nullif(PrevModalPrice, 0) * 100 AS ChangePct
FROM l WHERE PrevModalPrice IS NOT NULL AND ModalPrice <> PrevModalPrice"""


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names between which the product report probably splits one product's revenue."""
    return names.similar_names(tables.clean_raw(spark, data_dir))


SIMILAR_PRODUCT_NAMES_SQL = f"""WITH {CLEAN_LINES_CTE},
n AS (SELECT trim(regexp_replace(upper(Description), ' +', ' ', 'g'), ' ') AS name, {money("Revenue")} AS revenue
      FROM clean WHERE Description IS NOT NULL GROUP BY 1 HAVING name <> ''),
f AS (SELECT DISTINCT name, CASE WHEN length(name) < 3 THEN name ELSE substring(name, CAST(i AS INT), 3) END AS fragment
      FROM n, unnest(generate_series(1, greatest(length(name) - 2, 1))) AS t(i)),
k AS (SELECT name, count(*) AS k FROM f GROUP BY 1),
s AS (SELECT a.name AS NameA, b.name AS NameB, count(*) AS shared FROM f a JOIN f b
      ON a.fragment = b.fragment AND a.name < b.name GROUP BY 1, 2)
SELECT NameA, NameB, shared / (ka.k + kb.k - shared) AS Similarity, na.revenue AS RevenueA, nb.revenue AS RevenueB
FROM s JOIN k ka ON ka.name = NameA JOIN k kb ON kb.name = NameB JOIN n na ON na.name = NameA JOIN n nb ON nb.name = NameB
WHERE shared / (ka.k + kb.k - shared) >= 0.8"""
