"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads its whole tables and returns one row per record, or
per pair found.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination, langid, mixing, simhash, templates, tokens, toxicity, vectors, wrappers
from tillroll.llm.sampling import held_out
from tillroll.llm.secrets import secrets
from tillroll.plans.tables import table

PATTERNS = ["assign", "access", "hex"]
MIX_WEIGHTS = [1.0, 2.0, 3.0]
TOXIC_FROM = 0.3
VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts of the three plain patterns, a digest of their spans,
    and all spans as ``kind:start:end``, those confirmed by their structure included."""
    found = table(spark, data_dir, "documents").select("doc_id", secrets("text").alias("found"))
    counts = [_number(kind).alias(f"n_{kind}") for kind in PATTERNS]
    plain = F.filter("found", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the boilerplate lines it shares with earlier documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return templates.drop_recurring_lines(docs)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labels of four fifths of them."""
    docs = table(spark, data_dir, "documents")
    fold = held_out("doc_id", 5, 0)
    model = langid.learn(docs.where(~fold))
    return langid.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", fold.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of each embedding, at a cosine of 0.95."""
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = wrappers.extract(table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document with its offending sentences, learned from the labels of three
    quarters of the labelled ones."""
    docs, fold = table(spark, data_dir, "documents"), held_out("doc_id", 4, 2)
    model = toxicity.learn(docs, table(spark, data_dir, "labels").where(~fold))
    scored = toxicity.score(docs.select("doc_id", "text"), model, report=TOXIC_FROM)
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id", fold.alias("held_out"), score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"), F.col("toxicity.sentences").alias("sentences")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources with weights 1, 2, 3 in turn takes of each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs, MIX_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken", "copies")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents and benchmark items found in them."""
    return contamination.find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 2,048. The vocabulary lies in the
    folder that the environment variable TOKENIZER_DIR names."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), CONTEXT_TOKENS)
