"""Opening the input tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_lines, to_facts
from tillroll.schema import FEED_SCHEMA, RAW_COLUMNS
from tillroll.sources.workspace import join_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines, the eight raw columns."""
    return table(spark, data_dir, "invoice_lines").select(*RAW_COLUMNS)


def line_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines of delivered CSV files."""
    return table(spark, data_dir, "line_files").select(*FEED_SCHEMA.fieldNames())


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "customer_accounts")


def stock_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "stock_catalog")


def clean_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with the raw columns (date still text)."""
    return clean_lines(invoice_lines(spark, data_dir))


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed fact rows computed from the raw lines (not stored)."""
    return to_facts(clean_raw(spark, data_dir))
