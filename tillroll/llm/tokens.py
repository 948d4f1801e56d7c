"""Counting the tokens of texts with a given tokenizer.

Texts are encoded in batches of similar size in bytes, and only the counts leave the Python workers.
No token reaches across a single space before a word character, so texts may be cut there and the
counts of the parts add up to that of the whole text. Long texts are cut so to fit a batch, and within
a batch every text is cut at all such spaces, so that what recurs is encoded once.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a text after which the next safe place to cut is taken.
PART = 50_000
BATCH_BYTES = 8_000_000
SAFE = re.compile(r"(?<=\S) (?=\w)")
BEFORE_SPACE = re.compile(r"(?<=\S)(?= \w)")


def encoder(kind: str, vocabulary: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens, for the content of a vocabulary file:
    ``.json`` of the tokenizers library or ``.model`` of sentencepiece."""
    if kind == ".json":
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
        tokenizer = Tokenizer.from_buffer(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=vocabulary)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    raise ValueError(f"no tokenizer library for files ending in {kind!r}")


def parts(text: str, size: int, keep_space: bool) -> Iterator[str]:
    """The text cut at the first safe place after every ``size`` characters. The space goes to the
    later part, or nowhere where the tokenizer puts one before every text by itself."""
    start = 0
    while len(text) - start > size and (cut := SAFE.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start() if keep_space else cut.end()
    yield text[start:]


def balanced(texts: Iterable[str], size: int, most: int, keep_space: bool) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of parts of about ``most`` bytes each, with the position of the text they belong to."""
    owners, batch, held = [], [], 0
    for k, text in enumerate(texts):
        for part in parts(text, size, keep_space):
            owners.append(k)
            batch.append(part)
            held += len(part.encode("utf-8", "replace"))
            if held >= most:
                yield owners, batch
                owners, batch, held = [], [], 0
    if batch:
        yield owners, batch


def n_tokens(text: str, tokenizer: str, part: int = PART) -> Column:
    """Number of tokens of a text column, without begin, end or added special tokens.

    ``tokenizer`` is the path of a vocabulary file. Spark's driver reads it once and sends its content
    along, so executors need no copy. Null texts have no tokens.
    """
    kind, vocabulary = Path(tokenizer).suffix, Path(tokenizer).read_bytes()
    keep_space = kind == ".json"
    cut = (BEFORE_SPACE if keep_space else SAFE).split

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = encoder(kind, vocabulary)
        for texts in batches:
            total = np.zeros(len(texts), np.int64)
            for owners, batch in balanced(texts, part, BATCH_BYTES, keep_space):
                pieces = [cut(text) for text in batch]
                distinct = list(set().union(*pieces))
                known = dict(zip(distinct, lengths(distinct)))
                np.add.at(total, owners, [sum(map(known.__getitem__, p)) for p in pieces])
            yield pd.Series(total)

    return count(F.coalesce(F.col(text), F.lit("")))


def count_tokens(docs: DataFrame, tokenizer: str, most: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, whether it
    has more than ``most`` tokens.

    Null and empty texts count zero. Repeated rows each have a row. Further columns are left out.
    """
    return docs.select(
        F.col(id).alias(id), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), n_tokens(text, tokenizer).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > most)
