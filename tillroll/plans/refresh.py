"""Keeping the sales reports current as store files arrive.

Every refresh publishes a version with the sums of all files so far, the reports made from them, a list
of the files with their current delivery, and the sums that each newly read file added. The next refresh
reads only newer deliveries. If one replaces a file, what the file had added is taken back.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.feed import feed_facts, latest_deliveries, parse_lines
from tillroll.operators.partials import merged, partial_sums, report_rows
from tillroll.operators.upsert import arrival_spans
from tillroll.plans import tables
from tillroll.sources.versions import latest_version, new_version, publish_version
from tillroll.sources.workspace import join_path, work_dir


def refresh(spark: SparkSession, feed: DataFrame, root: str) -> bool:
    """Add the deliveries that the reports under ``root`` do not have yet; false if there are none.
    The first refresh always stores reports.

    ``feed`` may hold earlier deliveries too: they are skipped at the scan by their arrival time.
    Deliveries must come in the order of their arrival.
    """
    last, folder = latest_version(spark, root), new_version(spark, root)
    version = folder.rsplit("/", 1)[-1]
    stored = lambda name: spark.read.parquet(join_path(last, name))
    if last:
        files = stored("files")
        feed = feed.where(F.col("arrived_at") >= F.lit(files.agg(F.max("arrived_at")).scalar()))
        known = files.select("file_name", F.col("arrived_at").alias("known_at"))
        feed = feed.join(known, "file_name", "left").where("known_at IS NULL OR arrived_at > known_at").drop("known_at")
    arrived = feed.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at")).withColumn("version", F.lit(version))
    if last and arrived.isEmpty():
        return False

    facts = feed_facts(parse_lines(latest_deliveries(feed), ["file_name"]), ["file_name"])
    partial_sums(facts, ["file_name"]).write.parquet(join_path(folder, "added"))
    added = spark.read.parquet(join_path(folder, "added"))
    if last:
        replaced = files.join(arrived.select("file_name"), "file_name", "left_semi")
        # One folder for each earlier refresh that read one of the files.
        folders = [r.version for r in replaced.select("version").distinct().collect()]
        sets = [spark.read.parquet(join_path(root, "versions", v, "added")).withColumn("version", F.lit(v)) for v in folders]
        taken_back = reduce(DataFrame.union, sets).join(replaced, ["file_name", "version"], "left_semi") if sets else None
        sums = merged([stored("sums"), added], taken_back)
        arrived = arrived.union(files.join(arrived, "file_name", "left_anti").select(*arrived.columns))
    else:
        sums = merged([added])
    arrived.write.parquet(join_path(folder, "files"))
    sums.write.parquet(join_path(folder, "sums"))
    report_rows(spark.read.parquet(join_path(folder, "sums"))).write.parquet(join_path(folder, "reports"))
    publish_version(spark, root, folder)
    return True


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the seven reports after the latest refresh."""
    return spark.read.parquet(join_path(latest_version(spark, root), "reports"))


def refresh_reports(spark: SparkSession, data_dir: str, refreshes: int = 3) -> DataFrame:
    """The reports after all deliveries of a data folder, added in several refreshes as they arrived."""
    root = work_dir(spark, "refreshed")
    for arrived in arrival_spans(tables.line_files(spark, data_dir), refreshes):
        refresh(spark, arrived, root)
    return read_reports(spark, root)
