"""From raw documents to a training mix, in five stages.

``STAGES`` lists them in order. Each takes the session, the documents that the stage before has kept
and the folder of the other tables. All but the last return the columns of ``documents``.
``run`` stores every stage's result as Parquet before the next one reads it, so a restart or a lost
executor costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination, mixing, simhash, templates, toxicity
from tillroll.plans.tables import table
from tillroll.sources.workspace import work_dir

WEIGHTS = [1.0, 2.0, 3.0]
TOXIC_FROM = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.learn(docs, table(spark, data_dir, "labels"))
    return toxicity.score(docs, model, out="__toxicity").where(F.col("__toxicity.score") < TOXIC_FROM).drop("__toxicity")


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, less the lines they share with earlier ones."""
    return templates.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = contamination.find_items(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each."""
    return mixing.mix(docs, WEIGHTS).where("copies > 0")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stored = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
