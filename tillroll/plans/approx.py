"""Approximate and market-basket jobs over the clean lines of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, baskets
from tillroll.plans import tables


def approx_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customer_count(tables.facts(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(tables.facts(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(tables.facts(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitters(tables.facts(spark, data_dir), "StockCode", 0.01)


def basket_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_pair_counts(tables.facts(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(tables.facts(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.association_rules(tables.facts(spark, data_dir))
