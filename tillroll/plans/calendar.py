"""Calendar breakdown jobs and cancellation views over the lines of a data folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import calendar, cancellations, matching, unusual
from tillroll.plans import sales, tables
from tillroll.plans.sql import CLEAN_LINES_CTE, RAW_LINES_CTE, YEAR_MONTH, money
from tillroll.sources.workspace import checkpoint_root

log = logging.getLogger(__name__)


def country_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.country_monthly_sales(tables.facts(spark, data_dir))


_COUNTRY_MONTHS = f"""SELECT Country, {YEAR_MONTH}, {money("Revenue")} AS TotalRevenue,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Invoices,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers
FROM clean GROUP BY ALL"""

COUNTRY_MONTHLY_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}
{_COUNTRY_MONTHS} ORDER BY Country NULLS LAST, Year NULLS FIRST, Month NULLS FIRST"""


def mom_growth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.mom_growth_by_country(country_monthly_sales(spark, data_dir))


MOM_GROWTH_BY_COUNTRY_SQL = f"""WITH {CLEAN_LINES_CTE}, cm AS ({_COUNTRY_MONTHS})
SELECT Country, Year, Month, TotalRevenue,
       (TotalRevenue - lag(TotalRevenue) OVER w) / nullif(lag(TotalRevenue) OVER w, 0) * 100
         AS MoM_Growth_Pct
FROM cm WINDOW w AS (PARTITION BY Country ORDER BY Year NULLS FIRST, Month NULLS FIRST)
ORDER BY Country NULLS LAST, Year NULLS FIRST, Month NULLS FIRST"""


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.year_over_year_growth(sales.monthly_sales(spark, data_dir))


YEAR_OVER_YEAR_GROWTH_SQL = f"""WITH {CLEAN_LINES_CTE},
m AS (SELECT {YEAR_MONTH}, {money("Revenue")} AS TotalRevenue FROM clean GROUP BY ALL)
SELECT a.Year, a.Month, a.TotalRevenue, b.TotalRevenue AS PrevYearRevenue,
       (a.TotalRevenue - b.TotalRevenue) / nullif(b.TotalRevenue, 0) * 100 AS YoY_Growth_Pct
FROM m a LEFT JOIN m b ON b.Year = a.Year - 1 AND b.Month = a.Month
WHERE a.Year IS NOT NULL ORDER BY a.Year, a.Month"""


def rolling_30day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.rolling_30day_revenue(tables.facts(spark, data_dir))


ROLLING_30DAY_REVENUE_SQL = f"""WITH {CLEAN_LINES_CTE},
d AS (SELECT Country, CAST(InvoiceTime AS DATE) AS Day, sum(TRY_CAST(Revenue AS DECIMAL(28,8))) AS rev
      FROM clean WHERE InvoiceTime IS NOT NULL GROUP BY ALL)
SELECT Country, Day, CAST(rev AS DOUBLE) AS DayRevenue,
       CAST(sum(rev) OVER (PARTITION BY Country ORDER BY Day
                           RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS Rolling30Revenue
FROM d ORDER BY Country NULLS LAST, Day"""


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.daily_sales(tables.facts(spark, data_dir))


DAILY_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(InvoiceTime AS DATE) AS Day, {money("Revenue")} AS Revenue,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Invoices, CAST(count(*) AS BIGINT) AS Lines,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers
FROM clean WHERE InvoiceTime IS NOT NULL GROUP BY ALL ORDER BY Day"""


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.weekday_hour_sales(tables.facts(spark, data_dir))


WEEKDAY_HOUR_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT CAST(isodow(InvoiceTime) AS INT) AS Weekday, CAST(hour(InvoiceTime) AS INT) AS Hour,
       {money("Revenue")} AS Revenue, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Invoices,
       CAST(count(*) AS BIGINT) AS Lines
FROM clean WHERE InvoiceTime IS NOT NULL GROUP BY ALL ORDER BY Weekday, Hour"""


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.product_monthly_sales(tables.facts(spark, data_dir))


PRODUCT_MONTHLY_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT Description, {YEAR_MONTH}, {money("Revenue")} AS TotalRevenue,
       CAST(sum(Quantity) AS BIGINT) AS Units
FROM clean GROUP BY ALL ORDER BY Description NULLS LAST, Year NULLS FIRST, Month NULLS FIRST"""


def net_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.net_monthly_revenue(tables.invoice_lines(spark, data_dir))


_KINDS = f"""WITH {RAW_LINES_CTE},
k AS (SELECT *,
        coalesce(InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C') AND Quantity > 0
                 AND CustomerID IS NOT NULL, false) AS is_clean,
        coalesce(InvoiceNo IS NOT NULL AND starts_with(InvoiceNo, 'C') AND CustomerID IS NOT NULL
                 AND Quantity < 0, false) AS is_cancel,
        coalesce(starts_with(InvoiceNo, 'C') AND Quantity < 0, false) AS is_return
      FROM lines)"""

NET_MONTHLY_REVENUE_SQL = f"""{_KINDS},
g AS (SELECT {YEAR_MONTH},
        coalesce({money("CASE WHEN is_clean THEN Revenue END")}, 0) AS Gross,
        coalesce({money("CASE WHEN is_cancel THEN Revenue END")}, 0) AS Cancelled
      FROM k WHERE is_clean OR is_cancel GROUP BY ALL)
SELECT Year, Month, Gross, Cancelled, Gross + Cancelled AS Net FROM g
ORDER BY Year NULLS FIRST, Month NULLS FIRST"""


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.cancellation_rates(tables.invoice_lines(spark, data_dir))


CANCELLATION_RATES_SQL = f"""WITH {RAW_LINES_CTE},
i AS (SELECT DISTINCT year(InvoiceTime) AS y, month(InvoiceTime) AS m, InvoiceNo FROM lines
      WHERE InvoiceNo IS NOT NULL AND CustomerID IS NOT NULL),
c AS (SELECT CAST(y AS INT) AS Year, CAST(m AS INT) AS Month,
        CAST(count_if(NOT starts_with(InvoiceNo, 'C')) AS BIGINT) AS Invoices,
        CAST(count_if(starts_with(InvoiceNo, 'C')) AS BIGINT) AS CancelledInvoices
      FROM i GROUP BY ALL)
SELECT Year, Month, Invoices, CancelledInvoices,
       CancelledInvoices / (Invoices + CancelledInvoices) * 100 AS CancelRatePct
FROM c ORDER BY Year NULLS FIRST, Month NULLS FIRST"""


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.returns_by_product(tables.invoice_lines(spark, data_dir))


RETURNS_BY_PRODUCT_SQL = f"""{_KINDS},
r AS (SELECT StockCode, CAST(count_if(is_return) AS BIGINT) AS ReturnLines,
        CAST(-sum(CASE WHEN is_return THEN Quantity END) AS BIGINT) AS ReturnedUnits,
        -{money("CASE WHEN is_return THEN Revenue END")} AS ReturnValue,
        CAST(coalesce(sum(CASE WHEN is_clean THEN Quantity END), 0) AS BIGINT) AS SoldUnits
      FROM k GROUP BY StockCode)
SELECT *, ReturnedUnits / nullif(SoldUnits, 0) * 100 AS ReturnRatePct FROM r WHERE ReturnLines > 0"""


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sale each cancelled line takes back, and after how many days."""
    return matching.match_cancellations(tables.invoice_lines(spark, data_dir))


MATCH_CANCELLATIONS_SQL = f"""WITH {RAW_LINES_CTE},
c AS (SELECT row_number() OVER () AS id, * FROM lines
      WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0 AND CustomerID IS NOT NULL),
s AS (SELECT * FROM lines
      WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND CustomerID IS NOT NULL),
m AS (SELECT id, max({{'t': s.InvoiceTime, 'i': s.InvoiceNo}}) AS sale FROM c JOIN s
      ON s.CustomerID = c.CustomerID AND s.StockCode = c.StockCode AND s.InvoiceTime <= c.InvoiceTime
         AND s.Quantity >= -c.Quantity GROUP BY id)
SELECT InvoiceNo, CustomerID, StockCode, Quantity, UnitPrice, InvoiceTime AS CancelTime, sale.i AS SaleInvoiceNo,
       sale.t AS SaleTime, CAST(date_diff('day', CAST(sale.t AS DATE), CAST(InvoiceTime AS DATE)) AS INT) AS DaysToCancel
FROM c LEFT JOIN m USING (id)"""


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's revenue change comes from new and dropped products, units and prices."""
    return calendar.revenue_change_drivers(tables.facts(spark, data_dir))


REVENUE_CHANGE_DRIVERS_SQL = f"""WITH {CLEAN_LINES_CTE},
p AS (SELECT date_trunc('month', InvoiceTime) AS m, coalesce('=' || StockCode, '') AS code, {money("Revenue")} AS r, sum(Quantity) AS u
      FROM clean WHERE InvoiceTime IS NOT NULL AND UnitPrice IS NOT NULL GROUP BY ALL),
m AS (SELECT m, lag(m) OVER (ORDER BY m) AS before FROM (SELECT DISTINCT m FROM p)),
later AS (SELECT m.m, code, r, u FROM p JOIN m ON m.m = p.m WHERE before IS NOT NULL),
earlier AS (SELECT m.m, code, r, u FROM p JOIN m ON m.before = p.m)
SELECT CAST(year(m) AS INT) AS Year, CAST(month(m) AS INT) AS Month,
       coalesce(sum(l.r), 0) - coalesce(sum(e.r), 0) AS RevenueChange,
       coalesce(sum(l.r) FILTER (e.u IS NULL), 0) AS NewProducts,
       -coalesce(sum(e.r) FILTER (l.u IS NULL), 0) AS DroppedProducts,
       coalesce(sum((l.u - e.u) * (e.r / e.u)), 0) AS UnitsEffect,
       coalesce(sum((l.r / l.u - e.r / e.u) * l.u), 0) AS PriceEffect
FROM later l FULL JOIN earlier e USING (m, code) GROUP BY m ORDER BY m"""


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's daily revenue with what was expected, and the days that are far from it.

    Logs how many of some planted unusual days the same rule finds.
    """
    checkpoint_root(spark)
    daily = unusual.daily_revenue(tables.facts(spark, data_dir)).checkpoint()
    found = unusual.planted_days_found(daily).first()
    log.info("unusual days: %s planted, share found %s, share of other days marked %s", *found)
    return unusual.unusual_days(daily)
