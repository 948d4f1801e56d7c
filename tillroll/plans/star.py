"""The star schema of a data folder, and the dashboard table built on it."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import star
from tillroll.plans import tables
from tillroll.plans.sql import CLEAN_LINES_CTE, money
from tillroll.sources.versions import latest_version, new_version, publish_version
from tillroll.sources.workspace import join_path, output_dir


def write_star(spark: SparkSession, raw: DataFrame, accounts: DataFrame, products: DataFrame, root: str) -> str:
    """Publish a star schema under ``root`` and return its folder.

    The dimensions are stored first, so that the fact table refers to the keys as stored. Readers see
    the new version only after every fact key was found in its dimension.
    """
    folder = new_version(spark, root)
    for name, members in star.dimensions(raw, accounts, products).items():
        members.write.parquet(join_path(folder, name))
    stored = {name: spark.read.parquet(join_path(folder, name)) for name in star.KEYS}
    star.fact_table(raw, stored).write.parquet(join_path(folder, "sales"))
    if missing := star.missing_keys(spark.read.parquet(join_path(folder, "sales")), stored):
        raise ValueError(f"keys of the fact table missing from their dimensions: {missing}")
    publish_version(spark, root, folder)
    return folder


def read_star(spark: SparkSession, root: str) -> DataFrame:
    """Every sale of the latest published star schema with what its dimensions say."""
    folder = latest_version(spark, root)
    stored = {name: spark.read.parquet(join_path(folder, name)) for name in star.KEYS}
    return star.star_rows(spark.read.parquet(join_path(folder, "sales")), stored)


def build_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema of a data folder and return its sales with their dimensions."""
    root = output_dir(spark, data_dir, "star")
    write_star(spark, tables.invoice_lines(spark, data_dir), tables.customer_accounts(spark, data_dir), tables.stock_catalog(spark, data_dir), root)
    return read_star(spark, root)


def build_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table behind a sales dashboard, with all subtotals, from a newly built star schema."""
    return star.sales_cube(build_sales_star(spark, data_dir))


SALES_STAR_CTE = f"""{CLEAN_LINES_CTE},
a AS (SELECT CustomerID, min(segment) AS segment FROM customer_accounts GROUP BY 1),
p AS (SELECT StockCode, min(category) AS category FROM stock_catalog GROUP BY 1),
star AS (
  SELECT c.InvoiceNo, CAST(c.InvoiceTime AS DATE) AS SaleDate, coalesce(a1.CustomerID, a2.CustomerID) AS AccountID,
         CASE WHEN a1.CustomerID IS NULL THEN a2.segment ELSE a1.segment END AS segment,
         coalesce(p1.StockCode, p2.StockCode) AS ProductCode,
         CASE WHEN p1.StockCode IS NULL THEN p2.category ELSE p1.category END AS category,
         nullif(upper(trim(c.Country, ' ')), '') AS Market, c.Quantity, c.UnitPrice, c.Revenue
  FROM clean c
  LEFT JOIN a a1 ON a1.CustomerID = c.CustomerID
  LEFT JOIN a a2 ON a2.CustomerID = regexp_replace(trim(c.CustomerID, ' '), '\\.0$', '')
  LEFT JOIN p p1 ON p1.StockCode = c.StockCode
  LEFT JOIN p p2 ON p2.StockCode = upper(c.StockCode)
)"""

BUILD_SALES_STAR_SQL = f"WITH {SALES_STAR_CTE} SELECT * FROM star"

BUILD_SALES_CUBE_SQL = f"""WITH {SALES_STAR_CTE},
m AS (SELECT *, strftime(SaleDate, '%Y-%m') AS Month FROM star)
SELECT concat_ws('+', CASE WHEN grouping(Month) = 0 THEN 'Month' END, CASE WHEN grouping(Market) = 0 THEN 'Market' END,
                 CASE WHEN grouping(segment) = 0 THEN 'segment' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END) AS GroupedBy,
       Month, Market, segment, category, {money("Revenue")} AS TotalRevenue, CAST(count(*) AS BIGINT) AS Lines,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Invoices, CAST(count(DISTINCT AccountID) AS BIGINT) AS Accounts
FROM m GROUP BY CUBE (Month, Market, segment, category)"""
