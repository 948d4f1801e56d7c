"""Merging deliveries into a fact table keyed by (file_name, line_no).

A delivery's clean lines replace every row of the same file: rows the newer delivery lacks or
no longer passes cleaning disappear. Each file shows the rows of its latest delivery seen so far,
so applying a delivery twice, or an older one after a newer one, changes nothing.

Every merge writes its own partition of the table and then lists its deliveries, with the merge's
number, in a small ledger next to it. Readers keep the rows that the ledger names as each file's
latest. So a merge costs as much as its batch, never rewrites earlier rows, and one that stops
half-way stays invisible until it is run again under the same number. :func:`compact` writes the
current rows as a new table when many replaced rows have piled up.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.operators.feed import feed_facts, latest_deliveries, parse_lines
from tillroll.schema import FACT_SCHEMA, FEED_SCHEMA

MERGE = "merge"
CARRY = ["file_name", "line_no", "arrived_at"]
MERGE_FIELD = StructField(MERGE, LongType(), True)
UPSERT_SCHEMA = StructType([*(FEED_SCHEMA[name] for name in CARRY), *FACT_SCHEMA.fields])
LEDGER_SCHEMA = StructType([FEED_SCHEMA["file_name"], FEED_SCHEMA["arrived_at"], MERGE_FIELD])


def ledger_path(table_path: str) -> str:
    """Where the deliveries of every merge are recorded, next to the table."""
    return table_path.rstrip("/") + "_deliveries"


def merge_deliveries(spark: SparkSession, table_path: str, deliveries: DataFrame, merge: int) -> None:
    """Merge a batch of whole deliveries, given as stored feed rows, as merge number ``merge``.

    Numbers grow from merge to merge. A repeated number replaces what that merge wrote before.
    """
    latest = latest_deliveries(deliveries)
    facts = feed_facts(parse_lines(latest), CARRY)
    facts.write.mode("overwrite").parquet(f"{table_path}/{MERGE}={merge}")
    files = deliveries.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    files.write.mode("overwrite").parquet(f"{ledger_path(table_path)}/{MERGE}={merge}")


def read_upserted(spark: SparkSession, table_path: str) -> DataFrame:
    """The current rows: those of each file's latest delivery, from the last merge that brought it."""
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path(table_path))
    current = ledger.groupBy("file_name").agg(F.max(F.struct("arrived_at", MERGE)).alias("last"))
    rows = spark.read.schema(StructType([*UPSERT_SCHEMA.fields, MERGE_FIELD])).parquet(table_path)
    return rows.join(current.select("file_name", f"last.{MERGE}"), ["file_name", MERGE], "left_semi").select(
        *UPSERT_SCHEMA.fieldNames()
    )


def compact(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the current rows as the first merge of a new table at ``new_path``, with their ledger."""
    read_upserted(spark, table_path).write.mode("overwrite").parquet(f"{new_path}/{MERGE}=0")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path(table_path))
    files = ledger.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    files.write.mode("overwrite").parquet(f"{ledger_path(new_path)}/{MERGE}=0")


def arrival_spans(feed: DataFrame, spans: int) -> list[DataFrame]:
    """The feed in consecutive spans of arrival time. Their bounds come from one small aggregate."""
    micros = F.unix_micros("arrived_at")
    bounds = feed.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    lo, hi = bounds["lo"] or 0, bounds["hi"] or 0
    cuts = [lo + (hi - lo + 1) * i // spans for i in range(spans + 1)]
    return [feed.where((micros >= F.lit(start)) & (micros < F.lit(end))) for start, end in zip(cuts, cuts[1:])]


def merge_in_order(spark: SparkSession, feed: DataFrame, batches: int, table_path: str) -> None:
    """Merge the whole feed in ``batches`` consecutive spans of arrival time, one merge for each."""
    for i, arrived in enumerate(arrival_spans(feed, batches)):
        merge_deliveries(spark, table_path, arrived, merge=i)
