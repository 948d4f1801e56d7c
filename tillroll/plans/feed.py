"""Jobs over the delivered-file feed (``line_files``) of a data folder."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import feed, upsert
from tillroll.operators.cleaning import is_clean
from tillroll.plans import tables
from tillroll.plans.ingest import written_counts
from tillroll.sources import invoices
from tillroll.sources.workspace import output_dir, work_dir

FEED_FACT_KEY = ["file_name", "line_no"]


def parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored data line split into the eight raw columns, before cleaning."""
    return feed.parse_lines(tables.line_files(spark, data_dir))


def feed_fact_schema():
    from pyspark.sql.types import StructType

    from tillroll.schema import FACT_SCHEMA, FEED_SCHEMA

    return StructType([FEED_SCHEMA["file_name"], FEED_SCHEMA["line_no"], *FACT_SCHEMA.fields])


def ingest_feed(spark: SparkSession, lines: DataFrame, fact_path: str) -> dict:
    """Parse the latest delivery of each file, clean it and replace the fact table at ``fact_path``.

    The parsed and clean line counts are observed on the same pass that writes the table.
    """
    parsed = feed.parse_lines(feed.latest_deliveries(lines), carry=FEED_FACT_KEY)
    audit = Observation("feed_audit")
    observed = parsed.observe(
        audit, F.count(F.lit(1)).alias("RawRows"), F.count_if(is_clean()).alias("CleanRows")
    )
    invoices.write_facts(feed.feed_facts(observed, FEED_FACT_KEY), fact_path)
    stored = spark.read.schema(feed_fact_schema()).parquet(fact_path)
    return {k: int(v) for k, v in written_counts(audit, parsed, stored).items()}


def ingest_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact table of the delivered files and return its rows as read back."""
    path = output_dir(spark, data_dir, "feed-facts")
    ingest_feed(spark, tables.line_files(spark, data_dir), path)
    schema = feed_fact_schema()
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def file_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery with its number, header check, line counts and arrival lag."""
    return feed.delivery_audit(tables.line_files(spark, data_dir))


def upsert_redelivered_files(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Merge all deliveries, in arrival order, into a table keyed by file and line."""
    path = work_dir(spark, "upserted")
    upsert.merge_in_order(spark, tables.line_files(spark, data_dir), batches, path)
    return upsert.read_upserted(spark, path)


def late_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, re-deliveries and late files per store and month of the upload day."""
    return feed.late_file_summary(tables.line_files(spark, data_dir))


def store_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and thin store uploads per day."""
    return feed.store_day_completeness(tables.line_files(spark, data_dir))


def revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and re-delivered files restate the revenue of earlier months."""
    return feed.revenue_as_known(tables.line_files(spark, data_dir))


LATE_FILE_SUMMARY_SQL = r"""WITH d AS (SELECT DISTINCT file_name, arrived_at FROM line_files),
f AS (SELECT file_name, min(arrived_at) AS first_at, count(*) AS deliveries FROM d GROUP BY file_name),
p AS (SELECT nullif(regexp_extract(file_name, 'store(\d+)', 1), '') AS Store, deliveries, first_at,
             CAST(try_strptime(nullif(regexp_extract(file_name, '(\d{4}/\d{2}/\d{2})', 1), ''), '%Y/%m/%d')
                  AS DATE) AS day
      FROM f)
SELECT Store, CAST(year(day) AS INT) AS Year, CAST(month(day) AS INT) AS Month,
       CAST(count(*) AS BIGINT) AS Files, CAST(sum(deliveries) - count(*) AS BIGINT) AS Redeliveries,
       CAST(count_if(epoch_us(first_at) - (day - DATE '1970-01-01' + 1) * 86400000000 > 2 * 86400000000)
            AS BIGINT) AS LateFiles,
       count_if(epoch_us(first_at) - (day - DATE '1970-01-01' + 1) * 86400000000 > 2 * 86400000000)
         / count(*) * 100 AS LateSharePct
FROM p GROUP BY ALL ORDER BY Store NULLS LAST, Year NULLS FIRST, Month NULLS FIRST"""
