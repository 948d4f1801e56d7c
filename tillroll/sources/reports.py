"""Publishing reports: one Parquet table and one ordered CSV export per report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.invoices import CSV_OPTIONS


def write_report(df: DataFrame, path: str) -> None:
    """Replace one unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def export_csv(df: DataFrame, path: str, order: list[Column]) -> None:
    """Replace a CSV folder holding one part file in the given row order.

    Reports are small (months, countries or a top-k), so a single part file is cheap. Null is an
    empty field; a field with a comma or quote is quoted with inner quotes doubled; nothing is
    trimmed.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read an exported report, line breaks within fields included; the schema is inferred only when none is given."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
