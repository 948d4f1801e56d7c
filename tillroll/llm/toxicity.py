"""Toxicity by multiple-instance learning.

A document is a bag of sentences. Each sentence has a probability of being toxic, from a logistic
model of its words, and the document is toxic if any sentence is: the noisy-or
1 - (1 - p1)(1 - p2)... Training sees labels of documents only, yet learns which sentences carry
them, so the model also points out the offending sentences.
"""

import math
import re
from array import array
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import per_class

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W_]+")
#: Words that start alike share a weight besides their own, so that inflected forms help each other.
STEM = 5


@dataclass
class Model:
    """``weights`` of features and the ``bias`` of a sentence, in log-odds."""

    weights: dict[str, float]
    bias: float
    words: dict[str, float] = field(default_factory=dict, repr=False)

    def word(self, word: str) -> float:
        """Weight of a word and its stem together, remembered for the words met last."""
        weight = self.words.get(word)
        if weight is None:
            if len(self.words) > 500_000:
                self.words.clear()
            weight = self.words[word] = self.weights.get(word, 0.0) + self.weights.get(word[:STEM] + "*", 0.0)
        return weight


def features(sentence: str) -> list[str]:
    """The distinct lower-cased words of a sentence, and for each the stem it starts with."""
    words = set(WORD.findall(sentence.lower()))
    return [*words, *[w[:STEM] + "*" for w in words]]


def sentences(text: str | None) -> list[tuple[int, int]]:
    """Spans of the sentences of a text, cut after . ! ? and at line ends."""
    return [m.span() for m in SENTENCE.finditer(text or "")]


def train(texts: list[str], labels: list[int], importance: list[float], steps: int = 200, rate: float = 0.1, penalty: float = 1e-4, least_docs: int = 5) -> Model:
    """Fit by gradient descent (Adam) on the weighted log loss of whole documents.

    Features in fewer than ``least_docs`` documents are left out. ``penalty`` (L1) keeps features at
    zero that explain little more than single mislabelled documents.
    """
    if len(set(labels)) < 2:
        share = float(np.clip(np.average(labels, weights=importance), 1e-4, 1 - 1e-4)) if labels else 1e-4
        return Model({}, float(np.log(share / (1 - share))))
    # Features are numbered as they come, so that the sample is held as integers, not as strings.
    numbers: dict[str, int] = {}
    flat, sizes, doc = array("i"), array("i"), array("i")
    for k, text in enumerate(texts):
        for start, end in sentences(text) or [(0, 0)]:
            found = features(text[start:end])
            flat.extend([numbers.setdefault(f, len(numbers)) for f in found])
            sizes.append(len(found))
            doc.append(k)
    col, doc = np.array(flat), np.array(doc)
    row = np.repeat(np.arange(len(doc)), np.array(sizes))
    in_docs = np.bincount(np.unique(doc[row].astype(np.int64) * len(numbers) + col) % max(1, len(numbers)), minlength=len(numbers))
    index = np.cumsum(in_docs >= least_docs) - 1
    kept = in_docs[col] >= least_docs
    row, col, features_kept = row[kept], index[col[kept]], int((in_docs >= least_docs).sum())
    y, weight = np.array(labels, float), np.array(importance, float) / np.sum(importance)
    theta = np.zeros(features_kept + 1)
    theta[-1] = -5.0
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.clip(theta[-1] + np.bincount(row, theta[col], len(doc)), -30, 30)
        p = 1 / (1 + np.exp(-z))
        clean = np.bincount(doc, np.log1p(-p), len(texts))  # log of the chance that no sentence is toxic
        toxic = np.maximum(-np.expm1(clean), 1e-12)
        slope = weight * np.where(y > 0, -np.exp(clean) / toxic, 1.0)
        at_sentence = slope[doc] * p
        gradient = np.append(np.bincount(col, at_sentence[row], features_kept), at_sentence.sum())
        gradient[:-1] += penalty * np.tanh(10 * theta[:-1])
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Model({f: float(theta[index[k]]) for f, k in numbers.items() if in_docs[k] >= least_docs}, float(theta[-1]))


def sentence_scores(model: Model, text: str | None) -> list[float]:
    """Probability of each of :func:`sentences` to be toxic."""
    scores = []
    for m in SENTENCE.finditer(text or ""):
        z = model.bias + sum(map(model.word, set(WORD.findall(m[0].lower()))))
        scores.append(1 / (1 + math.exp(-min(30.0, max(-30.0, z)))))
    return scores


def learn(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic", per_label: int = 1500, max_chars: int = 50_000) -> Model:
    """Train on at most ``per_label`` documents of each label, drawn from those of at most ``max_chars``.

    Importance weights restore the labels' true shares. The sample passes through the Spark
    driver.
    """
    known = labels.where(F.col(toxic).isin(0, 1) & F.col(id).isNotNull()).groupBy(F.col(id).alias("id")).agg(F.max(toxic).alias("toxic"))
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    short = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).where(F.length("text") <= max_chars)
    usable = known.join(short.select("id"), "id", "left_semi")
    chosen = per_class(usable, "toxic", "id", per_label, {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()})
    rows = (
        short.join(F.broadcast(chosen), "id")
        .select("toxic", "text")
        .collect()
    )
    taken = {t: sum(r.toxic == t for r in rows) for t in shares}
    return train([r.text for r in rows], [r.toxic for r in rows], [shares[r.toxic] / taken[r.toxic] for r in rows])


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "toxicity", report: float = 0.3) -> DataFrame:
    """Add a struct column ``out``: ``score`` of the document, 0 to 1, and ``sentences``, the spans
    (start, end, score) of those that reach ``report`` on their own. Null and blank texts score
    like one sentence without known words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            each = sentence_scores(shared.value, t)
            whole = -np.expm1(np.log1p(-np.minimum(each or sentence_scores(shared.value, "-"), 1 - 1e-15)).sum())
            found = [{"start": a, "end": b, "score": p} for (a, b), p in zip(sentences(t), each) if p >= report] if max(each, default=0) >= report else []
            rows.append((float(whole), found))
        return pd.DataFrame(rows, columns=["score", "sentences"])

    return docs.withColumn(out, of(text))
