"""Language and toxicity models on held-out documents."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import langid, queries, toxicity
from tillroll.llm.sampling import per_class


@pytest.fixture(scope="session")
def text_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_code_lengths_follow_the_counts():
    model = langid.train({"a": ["abab"], "b": ["ccc"]}, order=1)
    # The start is followed by a once (1 of 1 + 1 for the escape), a by b twice (2 of 2 + 1).
    assert langid.code_lengths(model, "ab")[0] == pytest.approx(-math.log2(1 / 2) - math.log2(2 / 3), abs=1e-4)
    # After a, an a needs the escape (1 of 3) and then its own share (2 of 4 + 2).
    assert langid.code_lengths(model, "aa")[0] == pytest.approx(1 - math.log2(1 / 3) - math.log2(2 / 6), abs=1e-4)
    assert langid.classify(model, "abab") == ("a", pytest.approx(1, abs=0.05))
    assert langid.classify(model, None) == langid.classify(model, " 12 !") == ("und", 0.0)
    assert langid.classify(model, "ab" * 1_000_000)[0] == "a"


def test_code_lengths_in_many_scripts():
    """Each byte counts for itself, however many there are. The words are made up."""
    texts = {"a": "".join(map(chr, range(0x20, 0x800))), "b": "".join(map(chr, range(0x3000, 0x4000))) + "世界"}
    model = langid.train({k: [t] for k, t in texts.items()}, order=1)
    counts = {}
    for before, byte in zip(texts["b"].encode(), texts["b"].encode()[1:]):
        counts.setdefault(before, []).append(byte)
    first, second, third = "世".encode()
    after = lambda x, y: -math.log2(counts[x].count(y) / (len(counts[x]) + len(set(counts[x]))))
    longer, shorter = (langid.code_lengths(model, t)[1] for t in ("\u3fff世", "\u3fff"))
    assert longer - shorter == pytest.approx(after("\u3fff".encode()[-1], first) + after(first, second) + after(second, third), abs=1e-3)


def test_held_out_languages(spark, text_dir):
    docs = spark.read.parquet(os.path.join(text_dir, "documents.parquet")).select("doc_id", "lang")
    got = queries.languages(spark, text_dir).join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def test_no_known_language(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert {r.language.lang for r in langid.predict(docs, langid.learn(docs)).collect()} == {"und"}


def test_held_out_toxicity(spark, text_dir):
    labels = spark.read.parquet(os.path.join(text_dir, "labels.parquet")).select("doc_id", "toxic")
    got = queries.toxicity_scores(spark, text_dir).join(labels, "doc_id").where("held_out AND toxic IS NOT NULL").select("score", "toxic").toPandas()
    rank, toxic = got.score.rank(), got.toxic == 1
    auc = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert auc > 0.95
    assert (got.score[~toxic] < 0.3).mean() > 0.98


def test_sentences_are_found_from_document_labels(spark):
    rng = np.random.default_rng(1)
    plain = [" ".join(rng.choice(list("abcdefghij"), 6)) for _ in range(600)]
    texts = [f"{plain[k]}. {plain[k + 1]}{' awful' if k % 4 == 0 else ''}. {plain[k + 2]}." for k in range(0, 590)]
    model = toxicity.train(texts, [int(k % 4 == 0) for k in range(590)], [1.0] * 590)
    docs = spark.createDataFrame([(1, "a b c. d AWFUL e! f g."), (2, None), (3, ""), (4, "a b. " * 50)], "doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in toxicity.score(docs, model).collect()}
    assert got[1].score > 0.9 and [(s.start, s.end) for s in got[1].sentences] == [(6, 17)]
    assert max(got[k].score for k in (2, 3, 4)) < 0.3


def test_training_without_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.learn(docs, labels)).first().toxicity.score < 0.3


def test_sample_is_the_lowest_hashes_of_each_class(spark):
    rows = spark.range(5000).selectExpr("id", "IF(id % 50 = 0, 'rare', NULL) AS kind")
    got = {(r.kind, r.id) for r in per_class(rows, "kind", "id", 120).collect()}
    hashed = sorted((r.h, r.kind, r.id) for r in rows.selectExpr("xxhash64(id) AS h", "nvl(kind, '') AS kind", "id").collect())
    frequent = [i for _, kind, i in hashed if not kind][:120]
    assert got == {(None, i) for i in frequent} | {("rare", i) for i in range(0, 5000, 50)}
    sized = per_class(rows, "kind", "id", 120, {None: 4900, "rare": 100})
    assert {(r.kind, r.id) for r in sized.collect()} == got
    ranked = sized._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64(id" in ranked and "<=" in ranked


def test_long_texts_take_no_place_in_the_sample(spark):
    """Most labelled texts here are too long to learn from; the words are made up."""
    texts = [("calm words here. " * 4000 if k % 10 else f"calm {'awful' if k % 20 else 'words'} here.") for k in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(text LIKE '%awful%') AS toxic")
    model = toxicity.learn(docs, labels, per_label=60)
    asked = spark.createDataFrame([("calm awful here.",), ("calm words here.",)], "text string")
    high, low = (r.toxicity.score for r in toxicity.score(asked, model).collect())
    assert high > 2 * low
