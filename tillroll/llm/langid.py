"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts up to ``order`` bytes long counts which byte follows.
The code length of a byte comes from the longest known context that has seen it; each shorter step
costs the escape probability distinct / (total + distinct), as in PPM method C. The language whose
frozen counts give a text the shortest code wins.

The counts come from a bounded sample of labelled documents. They are laid out as one table of code
lengths per context and byte, so that coding a text takes two look-ups a byte.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import per_class

UNDETERMINED = "und"
BLOCK = 1 << 20


@dataclass
class Model:
    """``symbol`` of each byte, ``context`` of three symbols, and ``bits`` to code a symbol in a
    context in each language. Every byte of the samples has a symbol of its own; the last one stands
    for bytes that no language has seen, symbol 0 for the start."""

    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray
    bits: np.ndarray


def _symbols(data: bytes, symbol: np.ndarray, order: int) -> np.ndarray:
    return np.concatenate([np.zeros(order, np.uint8), symbol[np.frombuffer(data, np.uint8)]])


def train(samples: dict[str, list[str]], order: int = 3) -> Model:
    """A model from sample texts of each language; contexts are ``order`` (at most 3) bytes long."""
    languages = sorted(samples)
    if not languages:
        return Model([], np.zeros(256, np.uint8), np.zeros(1, np.int32), np.zeros((1, 2, 0), np.float32))
    seen = np.bincount(np.frombuffer("".join(t for l in languages for t in samples[l]).encode(), np.uint8), minlength=256)
    known = np.flatnonzero(seen)
    size = len(known) + 2  # fits a byte, as some bytes never occur in UTF-8
    symbol = np.full(256, size - 1, np.uint8)
    symbol[known] = np.arange(1, len(known) + 1)
    coded = {l: [_symbols(t.encode(), symbol, order).astype(np.int64) for t in samples[l]] for l in languages}

    # bits[l] has a row per context of the current length, shortest first; each longer context
    # starts from the row of the context one byte shorter.
    bits = np.full((len(languages), 1, size), np.log2(size), np.float64)
    rows = np.zeros(1, np.int64)
    for length in range(order + 1):
        keys = {}
        for l in languages:
            parts = []
            for s in coded[l]:
                key = np.zeros(len(s) - order, np.int64)
                for back in range(length, -1, -1):
                    key = key * size + s[order - back : len(s) - back]
                parts.append(key)
            keys[l] = np.unique(np.concatenate(parts or [np.zeros(0, np.int64)]), return_counts=True)
        known = np.unique(np.concatenate([k // size for k, _ in keys.values()]))
        shorter = rows[known % size ** max(length - 1, 0)]  # the context without its oldest byte
        longer = bits[:, shorter, :].copy()
        for n, l in enumerate(languages):
            key, count = keys[l]
            at, byte = np.searchsorted(known, key // size), key % size
            total = np.bincount(at, count, len(known))
            distinct = np.bincount(at, minlength=len(known))
            met = total > 0
            longer[n, met] -= np.log2(distinct[met] / (total[met] + distinct[met]))[:, None]
            longer[n, at, byte] = -np.log2(count / (total[at] + distinct[at]))
        # Contexts of this length that no language has seen keep the row of the shorter context.
        wide = np.tile(rows, size) if length else rows
        wide[known] = bits.shape[1] + np.arange(len(known))
        bits, rows = np.concatenate([bits, longer], axis=1), wide
    return Model(languages, symbol, rows.astype(np.int32), np.ascontiguousarray(bits.transpose(1, 2, 0), np.float32))


def code_lengths(model: Model, text: str) -> np.ndarray:
    """Bits that each language needs for the whole text."""
    data, total, size = text.encode(), np.zeros(len(model.languages)), model.bits.shape[1]
    order = round(np.log(len(model.context)) / np.log(size))
    coded = _symbols(data, model.symbol, order)
    for k in range(0, len(data), BLOCK):
        s = coded[k : k + BLOCK + order]
        key = np.zeros(len(s) - order, np.int64)
        for back in range(order, 0, -1):
            key = key * size + s[order - back : len(s) - back]
        total += model.bits[model.context[key], s[order:]].sum(axis=0, dtype=np.float64)
    return total


def classify(model: Model, text: str | None) -> tuple[str, float]:
    """Language and its posterior probability under equal priors; undetermined (score 0) without a letter."""
    if text is None or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    bits = code_lengths(model, text)
    best = int(bits.argmin())
    return model.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def learn(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 300, max_chars: int = 50_000) -> Model:
    """Train on at most ``per_language`` documents of each language with a non-null label and a
    text of at most ``max_chars``. The sample passes through the Spark driver."""
    usable = docs.where(F.col(lang).isNotNull() & F.length(text).between(1, max_chars))
    chosen = per_class(usable.select(F.col(id).alias("id"), F.col(lang).alias("lang")), "lang", "id", per_language)
    of_chosen = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    samples: dict[str, list[str]] = {}
    for row in of_chosen.select("lang", "text").toLocalIterator():
        samples.setdefault(row.lang, []).append(row.text or "")
    return train(samples)


def predict(docs: DataFrame, model: Model, text: str = "text", out: str = "language") -> DataFrame:
    """Add a struct column ``out`` (lang, score). Nothing but the text decides; a text without a
    letter is ``und`` with score 0, and so is every text if the model knows no language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        known = cache(lambda t: classify(shared.value, t)) if shared.value.languages else lambda t: (UNDETERMINED, 0.0)
        return pd.DataFrame([known(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn(out, of(text))
