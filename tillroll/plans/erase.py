"""Erasing customers who must be forgotten from a stored fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.star import matches, repaired_account
from tillroll.plans import tables
from tillroll.plans.ingest import stored_facts
from tillroll.plans.sql import CLEAN_LINES_CTE
from tillroll.sources import invoices
from tillroll.sources.workspace import exists, hadoop_path, join_path, work_dir


def without_customers(facts: DataFrame, accounts: DataFrame, erased: DataFrame) -> DataFrame:
    """Fact rows with a null CustomerID wherever it names an account in ``erased``.

    A customer number belongs to the account on file that equals it, else to the one that equals it
    without outer spaces and a final ``.0``. Both tables hold account numbers in ``CustomerID``.
    """
    known = accounts.where("CustomerID IS NOT NULL").select(F.col("CustomerID").alias("AccountID")).distinct()
    named = matches(facts, "CustomerID", known.withColumn("account", F.col("AccountID")), "AccountID", "account", repaired_account("CustomerID"))
    gone = named.join(erased.select(F.col("CustomerID").alias("account")), "account", "left_semi").select("CustomerID", F.lit(True).alias("gone"))
    return facts.join(gone, "CustomerID", "left").withColumn("CustomerID", F.when(F.col("gone").isNull(), F.col("CustomerID"))).select(*facts.columns)


def erase_customers(spark: SparkSession, fact_path: str, accounts: DataFrame, erased: DataFrame) -> None:
    """Erase accounts from the fact table at ``fact_path``, which keeps all its rows.

    The changed table is stored in full beside the old one before it takes its place. If the job stops
    while the table is replaced, the next call restores it from there first. Nothing else at the path
    survives, so no earlier file names an erased account.
    """
    staged = fact_path.rstrip("/") + "-erasing"
    complete = lambda path: exists(spark, join_path(path, "_SUCCESS"))
    if not complete(fact_path) and complete(staged):
        invoices.write_facts(invoices.read_facts(spark, staged), fact_path, rebalance=False)
    invoices.write_facts(without_customers(invoices.read_facts(spark, fact_path), accounts, erased), staged, rebalance=False)
    invoices.write_facts(invoices.read_facts(spark, staged), fact_path, rebalance=False)
    fs, folder = hadoop_path(spark, staged)  # written above
    fs.delete(folder, True)


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of a data folder's fact table from which all lapsed accounts were erased."""
    path = work_dir(spark, "erased-facts")
    invoices.write_facts(invoices.read_facts(spark, stored_facts(spark, data_dir)), path, rebalance=False)
    accounts = tables.customer_accounts(spark, data_dir)
    erase_customers(spark, path, accounts, accounts.where("churned = 1"))
    return invoices.read_facts(spark, path)


ERASE_ACCOUNTS_SQL = f"""WITH {CLEAN_LINES_CTE},
a AS (SELECT CustomerID, max(coalesce(churned, 0)) AS churned FROM customer_accounts GROUP BY 1)
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceTime AS InvoiceDate, UnitPrice,
       CASE WHEN coalesce(CASE WHEN e.CustomerID IS NULL THEN r.churned ELSE e.churned END, 0) = 0 THEN c.CustomerID END AS CustomerID,
       Revenue, nullif(Country, '') AS Country
FROM clean c LEFT JOIN a e ON e.CustomerID = c.CustomerID
LEFT JOIN a r ON r.CustomerID = regexp_replace(trim(c.CustomerID, ' '), '\\.0$', '')"""
