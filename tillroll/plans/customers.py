"""Customer analytics jobs over the clean lines of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, sequences
from tillroll.plans import tables
from tillroll.plans.sql import CLEAN_LINES_CTE, money


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return customers.rfm_scores(tables.facts(spark, data_dir))


_DATED = f"""WITH {CLEAN_LINES_CTE},
d AS (SELECT *, CAST(InvoiceTime AS DATE) AS Day FROM clean WHERE InvoiceTime IS NOT NULL)"""

_RFM = """SELECT CustomerID, (SELECT max(Day) + 1 FROM d) AS AsOf, max(Day) AS LastPurchase,
       CAST((SELECT max(Day) + 1 FROM d) - max(Day) AS INT) AS RecencyDays,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency, {m} AS Monetary
FROM d GROUP BY CustomerID""".format(m=money("Revenue"))

RFM_SCORES_SQL = f"""{_DATED}
{_RFM}"""


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores and segment code per customer."""
    return customers.rfm_segments(rfm_scores(spark, data_dir))


RFM_SEGMENTS_SQL = f"""{_DATED}, s AS ({_RFM}),
q AS (SELECT CustomerID,
        CAST(ntile(5) OVER (ORDER BY RecencyDays DESC, CustomerID) AS INT) AS RScore,
        CAST(ntile(5) OVER (ORDER BY Frequency ASC, CustomerID) AS INT) AS FScore,
        CAST(ntile(5) OVER (ORDER BY Monetary ASC NULLS FIRST, CustomerID) AS INT) AS MScore
      FROM s)
SELECT CustomerID, RScore, FScore, MScore,
       CAST(RScore AS VARCHAR) || CAST(FScore AS VARCHAR) || CAST(MScore AS VARCHAR) AS Segment
FROM q"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of first-purchase-month cohorts."""
    return customers.cohort_retention(tables.facts(spark, data_dir))


COHORT_RETENTION_SQL = f"""{_DATED},
cm AS (SELECT DISTINCT CustomerID, year(InvoiceTime) * 12 + month(InvoiceTime) - 1 AS ym FROM d),
f AS (SELECT CustomerID, min(ym) AS cohort FROM cm GROUP BY CustomerID),
sizes AS (SELECT cohort, count(*) AS n FROM f GROUP BY cohort),
a AS (SELECT cohort, ym - cohort AS idx, count(*) AS active FROM cm JOIN f USING (CustomerID)
      GROUP BY ALL)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS CohortMonth, CAST(idx AS INT) AS MonthIndex,
       CAST(n AS BIGINT) AS CohortSize, CAST(active AS BIGINT) AS ActiveCustomers,
       active / n * 100 AS RetentionPct
FROM a JOIN sizes USING (cohort) ORDER BY CohortMonth, MonthIndex"""


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, first-time versus returning customers and revenue."""
    return customers.new_vs_returning_revenue(tables.facts(spark, data_dir))


NEW_VS_RETURNING_REVENUE_SQL = f"""{_DATED},
x AS (SELECT *, year(InvoiceTime) * 12 + month(InvoiceTime) - 1 AS ym FROM d),
f AS (SELECT CustomerID, min(ym) AS first_ym FROM x GROUP BY CustomerID)
SELECT CAST(year(InvoiceTime) AS INT) AS Year, CAST(month(InvoiceTime) AS INT) AS Month,
  CAST(count(DISTINCT CASE WHEN ym = first_ym THEN CustomerID END) AS BIGINT) AS NewCustomers,
  CAST(count(DISTINCT CASE WHEN ym <> first_ym THEN CustomerID END) AS BIGINT) AS ReturningCustomers,
  coalesce({money("CASE WHEN ym = first_ym THEN Revenue END")}, 0) AS NewRevenue,
  coalesce({money("CASE WHEN ym <> first_ym THEN Revenue END")}, 0) AS ReturningRevenue
FROM x JOIN f USING (CustomerID) GROUP BY ALL ORDER BY Year, Month"""


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and longest gap between a customer's purchase days."""
    return customers.purchase_gaps(tables.facts(spark, data_dir))


PURCHASE_GAPS_SQL = f"""{_DATED},
days AS (SELECT DISTINCT CustomerID, Day FROM d),
g AS (SELECT CustomerID, Day, Day - lag(Day) OVER (PARTITION BY CustomerID ORDER BY Day) AS gap
      FROM days)
SELECT CustomerID, CAST(count(*) AS BIGINT) AS PurchaseDays,
       (max(Day) - min(Day)) / (count(*) - 1) AS AvgGapDays, CAST(max(gap) AS INT) AS MaxGapDays
FROM g GROUP BY CustomerID HAVING count(*) >= 2"""


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose lines name more than one country."""
    return customers.customer_country_conflicts(tables.facts(spark, data_dir))


CUSTOMER_COUNTRY_CONFLICTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CustomerID, CAST(count(DISTINCT Country) AS BIGINT) AS Countries,
       list_sort(list(DISTINCT Country)) AS CountryList
FROM clean WHERE Country IS NOT NULL GROUP BY CustomerID HAVING count(DISTINCT Country) >= 2"""


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three customers with most revenue in each country."""
    return customers.top_customers_by_country(tables.facts(spark, data_dir))


def _top_per_country_sql(key: str, k: int) -> str:
    return f"""WITH {CLEAN_LINES_CTE},
t AS (SELECT Country, {key}, {money("Revenue")} AS TotalRevenue FROM clean GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY Country
                                   ORDER BY TotalRevenue DESC NULLS LAST, {key} ASC NULLS LAST) AS rn
      FROM t)
SELECT Country, CAST(rn AS INT) AS Rank, {key}, TotalRevenue FROM r WHERE rn <= {k}
ORDER BY Country NULLS LAST, Rank"""


TOP_CUSTOMERS_BY_COUNTRY_SQL = _top_per_country_sql("CustomerID", 3)


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five descriptions with most revenue in each country."""
    return customers.top_products_by_country(tables.facts(spark, data_dir))


TOP_PRODUCTS_BY_COUNTRY_SQL = _top_per_country_sql("Description", 5)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per invoice."""
    return customers.invoice_totals(tables.facts(spark, data_dir))


INVOICE_TOTALS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT InvoiceNo, CAST(count(*) AS BIGINT) AS Lines, CAST(sum(Quantity) AS BIGINT) AS Units,
       {money("Revenue")} AS Revenue, min(InvoiceTime) AS FirstTime,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers
FROM clean GROUP BY InvoiceNo"""


def basket_size_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct products per clean invoice, summarised per month."""
    return customers.basket_size_by_month(tables.facts(spark, data_dir))


BASKET_SIZE_BY_MONTH_SQL = f"""WITH {CLEAN_LINES_CTE},
i AS (SELECT year(InvoiceTime) AS y, month(InvoiceTime) AS m, InvoiceNo, count(*) AS lines,
             count(DISTINCT StockCode) AS products
      FROM clean GROUP BY ALL)
SELECT CAST(y AS INT) AS Year, CAST(m AS INT) AS Month, CAST(count(*) AS BIGINT) AS Invoices,
       avg(lines) AS AvgLines, avg(products) AS AvgProducts, CAST(max(products) AS BIGINT) AS MaxProducts
FROM i GROUP BY ALL ORDER BY Year NULLS FIRST, Month NULLS FIRST"""


def repurchase_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: features from earlier purchases, and whether the customer bought again."""
    return customers.repurchase_snapshots(tables.facts(spark, data_dir))


REPURCHASE_TRAINING_SET_SQL = f"""{_DATED},
s AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(Day)), max(Day) - INTERVAL 89 DAY,
                                         INTERVAL 1 MONTH)) AS DATE) AS SnapshotDate FROM d),
f AS (SELECT CustomerID, SnapshotDate, CAST(SnapshotDate - max(Day) AS INT) AS RecencyDays,
             CAST(SnapshotDate - min(Day) AS INT) AS TenureDays,
             CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency, {money("Revenue")} AS Monetary
      FROM d JOIN s ON Day < SnapshotDate GROUP BY CustomerID, SnapshotDate)
SELECT f.*, CAST(EXISTS (SELECT 1 FROM d WHERE d.CustomerID = f.CustomerID AND d.Day >= f.SnapshotDate
                         AND d.Day < f.SnapshotDate + 90) AS INT) AS BoughtAgain FROM f"""


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least a twentieth of all customers buy one after another on later days."""
    return sequences.purchase_sequences(tables.facts(spark, data_dir))
