"""Publishing the seven sales reports and the chart tables derived from them.

Reports are computed from the stored fact table, written once as Parquet, and the CSV exports and
chart tables are made from the stored copies, so no report is computed twice. Growth is derived
from the stored monthly report rather than from the lines.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import charts, reports
from tillroll.plans.ingest import stored_facts
from tillroll.sources import invoices
from tillroll.sources.reports import export_csv, read_report_csv, write_report
from tillroll.sources.versions import latest_version, new_version, publish_version
from tillroll.sources.workspace import join_path, output_dir

REPORTS = [
    "monthly_sales",
    "top_products",
    "country_sales",
    "customer_count",
    "avg_order_value",
    "top_customers",
    "mom_growth",
]

CHARTS = [
    "chart_monthly_revenue",
    "chart_avg_order_value",
    "chart_mom_growth",
    "chart_top_products",
    "chart_country_revenue",
    "chart_customer_count",
    "chart_top_customers",
]


def report_order(name: str):
    """Row order of each published report."""
    months = [F.asc_nulls_first("Year"), F.asc_nulls_first("Month")]
    ranked = {
        "top_products": ("TotalRevenue", "Description"),
        "country_sales": ("TotalRevenue", "Country"),
        "customer_count": ("UniqueCustomers", "Country"),
        "top_customers": ("TotalRevenue", "CustomerID"),
    }
    if name in ranked:
        measure, key = ranked[name]
        return [F.desc_nulls_last(measure), F.asc_nulls_last(key)]
    return months


def _count_rows(spark: SparkSession, paths: dict[str, str], label: str) -> DataFrame:
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionAll, counts)


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent Spark actions from a few driver threads so their stages share the cluster.

    Each task is a function of no arguments; the results come back by name. An error in any task
    is raised here.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def publish(spark: SparkSession, fact_path: str, out_dir: str) -> dict[str, str]:
    """Write every report as Parquet under ``out_dir/parquet`` and CSV under ``out_dir/csv``.

    The six reports computed from the facts are written concurrently; growth is then derived from
    the stored monthly report, and the CSV exports are made from the stored copies. Returns the
    Parquet path of each report.
    """
    facts = invoices.read_facts(spark, fact_path)
    paths = {name: join_path(out_dir, "parquet", name) for name in REPORTS}
    builders = {
        "monthly_sales": lambda: reports.monthly_sales(facts),
        "top_products": lambda: reports.top_products(facts),
        "country_sales": lambda: reports.country_sales(facts),
        "customer_count": lambda: reports.customer_count(facts),
        "avg_order_value": lambda: reports.avg_order_value(facts),
        "top_customers": lambda: reports.top_customers(facts),
        "mom_growth": lambda: reports.mom_growth(spark.read.parquet(paths["monthly_sales"])),
    }
    def store(name):
        return lambda: write_report(builders[name](), paths[name])

    def export(name):
        return lambda: export_csv(
            spark.read.parquet(paths[name]), join_path(out_dir, "csv", name), report_order(name)
        )

    first = [name for name in REPORTS if name != "mom_growth"]
    run_concurrently({name: store(name) for name in first})
    store("mom_growth")()
    run_concurrently({name: export(name) for name in REPORTS})
    return paths


def publish_in_one_step(spark: SparkSession, fact_path: str, root: str) -> dict[str, str]:
    """Publish every report as a new version under ``root``; returns their Parquet paths.

    Readers who ask for :func:`published_reports` see the version before until all reports are stored.
    """
    folder = new_version(spark, root)
    paths = publish(spark, fact_path, folder)
    publish_version(spark, root, folder)
    return paths


def published_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven reports of the latest version under ``root``, all of one run."""
    folder = latest_version(spark, root)
    return {name: spark.read.parquet(join_path(folder, "parquet", name)) for name in REPORTS}


def publish_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the seven reports of a data folder and count each published report's rows.

    They go to ``out_dir`` or the folder's own place, as its latest version.
    """
    paths = publish_in_one_step(spark, stored_facts(spark, data_dir), out_dir or output_dir(spark, data_dir, "reports"))
    return _count_rows(spark, paths, "report")


def publish_facts(spark: SparkSession, fact_path: str, out_dir: str) -> DataFrame:
    """Publish the seven reports of a stored fact table into ``out_dir``, as its latest version.

    Returns each report's row count and the sum of its last column, taken from the CSV exports.
    """
    paths = publish_in_one_step(spark, fact_path, out_dir)
    exports = join_path(latest_version(spark, out_dir), "csv")
    totals = []
    for name, path in paths.items():
        exported = read_report_csv(spark, join_path(exports, name), spark.read.parquet(path).schema)
        totals.append(
            exported.agg(
                F.count(F.lit(1)).alias("row_count"), F.sum(exported.columns[-1]).cast("double").alias("value_sum")
            ).select(F.lit(name).alias("report"), "row_count", "value_sum")
        )
    return reduce(DataFrame.unionAll, totals)


def publish_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish from the fact table that a data folder already has, with each report's rows and total."""
    return publish_facts(spark, stored_facts(spark, data_dir), output_dir(spark, data_dir, "fact-reports"))


def chart_tables(spark: SparkSession, report_paths: dict[str, str]) -> dict[str, DataFrame]:
    """The seven chart tables, built from the published reports."""
    r = {name: spark.read.parquet(path) for name, path in report_paths.items()}
    return {
        "chart_monthly_revenue": charts.chart_monthly_revenue(r["monthly_sales"]),
        "chart_avg_order_value": charts.chart_avg_order_value(r["avg_order_value"]),
        "chart_mom_growth": charts.chart_mom_growth(r["mom_growth"]),
        "chart_top_products": charts.chart_top_products(r["top_products"]),
        "chart_country_revenue": charts.chart_country_revenue(r["country_sales"]),
        "chart_customer_count": charts.chart_customer_count(r["customer_count"]),
        "chart_top_customers": charts.chart_top_customers(r["top_customers"]),
    }


def write_chart_tables(spark: SparkSession, report_paths: dict[str, str], out_dir: str) -> dict[str, str]:
    """Replace each chart table under ``out_dir``; returns their paths."""
    tables = chart_tables(spark, report_paths)
    paths = {name: join_path(out_dir, name) for name in tables}

    def store(name):
        return lambda: write_report(tables[name], paths[name])

    run_concurrently({name: store(name) for name in tables})
    return paths


def build_chart_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the seven chart tables of a data folder, each under its name, and count their rows.

    They go to ``out_dir`` or the folder's own place, next to the reports they are made from.
    """
    out = out_dir or output_dir(spark, data_dir, "charts")
    report_paths = publish(spark, stored_facts(spark, data_dir), join_path(out, "reports"))
    return _count_rows(spark, write_chart_tables(spark, report_paths, out), "chart")
