"""Finding benchmark items in training documents, edited copies included.

A copy that scores enough shares many pairs of neighbouring words with its item, however the edits are
spread. So each item is looked up by its rarest pairs only, as many as it takes for every such copy to have
one of them. Where a document then holds enough pairs of an item close together, the passage is aligned
with the item by the Smith-Waterman algorithm, which tolerates changed, missing and added words.

Items are a query set: they go through the Spark driver in blocks of bounded size, and each block
takes one pass over the documents.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
SEED_WORDS = 2
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Block:
    """Benchmark items as arrays of word numbers (from 1) with the sorted codes of their word pairs, and
    the sorted codes of all seeds. ``holders[starts[k]:starts[k + 1]]`` are the items with seed ``k``."""

    ids: list
    items: list[np.ndarray]
    pairs: list[np.ndarray]
    vocabulary: dict[str, int]
    seeds: np.ndarray
    starts: np.ndarray
    holders: np.ndarray


def run_codes(words: np.ndarray) -> np.ndarray:
    """A 64-bit code for each run of SEED_WORDS word numbers; 0 for runs with an unknown word."""
    if len(words) < SEED_WORDS:
        return np.zeros(0, np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(words, SEED_WORDS)
    code = np.zeros(len(windows), np.uint64)
    for k in range(SEED_WORDS):
        code = (code + windows[:, k].astype(np.uint64)) * MIX
        code ^= code >> np.uint64(29)
    code[(windows == 0).any(axis=1)] = 0
    return code


def least_pairs(n_words: int, similarity: float) -> int:
    """How many word pairs any passage shares with an item of ``n_words`` if it scores enough.

    Matched words less errors are the score. Each error splits the matches once, so all but one more
    than the errors are followed by their neighbour.
    """
    return math.ceil(similarity * n_words - 1e-9) - 1


def prepare(items: list[tuple], similarity: float = 0.5) -> Block:
    """A block from (id, text) items. Items of one or two words match nothing."""
    vocabulary: dict[str, int] = {}
    numbered = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in WORD.findall((t or "").lower())], np.int32) for _, t in items]
    pairs = [np.unique(run_codes(n), return_counts=True) for n in numbered]
    every = np.concatenate([codes for codes, _ in pairs] or [np.zeros(0, np.uint64)])
    known, often = np.unique(every, return_counts=True)
    seeds = []
    for words, (codes, times) in zip(numbered, pairs):
        # The most common pairs may be passed over as long as they alone cannot be all that is shared.
        common = np.argsort(-often[np.searchsorted(known, codes)], kind="stable")
        least = least_pairs(len(words), similarity)
        seeds.append(codes[common[np.cumsum(times[common]) >= least]] if least > 0 else codes[:0])
    every = np.concatenate(seeds or [np.zeros(0, np.uint64)])
    order = np.argsort(every, kind="stable")
    found, starts = np.unique(every[order], return_index=True)
    holders = np.repeat(np.arange(len(seeds)), [len(c) for c in seeds])[order]
    return Block([i for i, _ in items], numbered, [codes for codes, _ in pairs], vocabulary, found, np.append(starts, len(every)), holders)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences (match 1, mismatch and gap -1), and the
    position in ``passage`` just after its end."""
    steps = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        fresh = np.zeros_like(row)
        fresh[1:] = np.maximum(row[:-1] + np.where(passage == word, 1, -1), np.maximum(row[1:] - 1, 0))
        row = np.maximum.accumulate(fresh + steps) - steps  # gaps along the passage
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def passages(block: Block, words: np.ndarray, similarity: float):
    """The stretches (start, end, item) of a document that may hold a copy of an item."""
    if not len(block.seeds):
        return
    codes = run_codes(words)
    at = np.flatnonzero(codes)
    codes = codes[at]
    seed = np.minimum(np.searchsorted(block.seeds, codes), len(block.seeds) - 1)
    held = np.unique(seed[block.seeds[seed] == codes])
    for k in sorted({k for s in held for k in block.holders[block.starts[s] : block.starts[s + 1]].tolist()}):
        n = len(block.items[k])
        # An alignment that scores enough is longer than its item by at most the points it may lose.
        least, reach = least_pairs(n, similarity), math.ceil((2 - similarity) * n)
        shared = at[np.isin(codes, block.pairs[k])]
        if len(shared) < least:
            continue
        first, last = shared[: len(shared) - least + 1], shared[least - 1 :]
        close = last - first <= reach
        first, last = first[close] - reach, last[close] + SEED_WORDS + reach
        cuts = np.flatnonzero(first[1:] > last[:-1]) + 1
        for start, end in zip(np.split(first, cuts), np.split(last, cuts)) if len(first) else []:
            yield max(0, int(start[0])), int(end[-1]), k


def _matches(block: Block, similarity: float):
    """Aligns each document with the items that it may hold."""

    def score(batches):
        number = block.vocabulary.get
        for batch in batches:
            out = []
            for key, text in zip(batch.column("id"), batch.column("text")):
                words = np.array([number(w, 0) for w in WORD.findall((text.as_py() or "").lower())], np.int32)
                for start, end, k in passages(block, words, similarity):
                    item = block.items[k]
                    best, last = align(item, words[start:end])
                    if best >= similarity * len(item):
                        out.append((key.as_py(), k, best / len(item), start + last))
            columns = list(zip(*out)) or [()] * 4
            types = [batch.schema.field("id").type, pa.int32(), pa.float64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "item", "score", "last_word"])

    return score


def find_items(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
    similarity: float = 0.5, block_items: int = 20_000,
) -> DataFrame:
    """The pairs (``id``, ``item``) of documents and benchmark items found in them, with the best
    ``score`` (alignment score over item length, 1 for an exact copy) and ``last_word``, the
    number of the document's word at which that alignment ends.

    Every copy that scores at least ``similarity`` is found, but for items of one or two words, which
    match nothing. Case and punctuation are ignored. Null and empty texts match nothing, and of documents that
    share an id the best score counts. Further columns are left out.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind, item_kind = rows.schema["id"].dataType, benchmark.schema[item].dataType
    spark, pairs, pending = docs.sparkSession, None, []

    def matches(items: list[tuple]) -> DataFrame:
        block = prepare(items, similarity)
        scored = rows.mapInArrow(_matches(block, similarity), f"id {kind.simpleString()}, item int, score double, last_word int")
        names = spark.createDataFrame(list(enumerate(block.ids)), f"number int, item_id {item_kind.simpleString()}")
        return scored.join(F.broadcast(names), F.col("item") == F.col("number")).select("id", "item_id", "score", "last_word")

    for row in benchmark.select(item, item_text).toLocalIterator():
        pending.append(tuple(row))
        if len(pending) == block_items:
            pairs, pending = matches(pending) if pairs is None else pairs.union(matches(pending)), []
    if pending or pairs is None:
        pairs = matches(pending) if pairs is None else pairs.union(matches(pending))
    best = pairs.groupBy("id", "item_id").agg(F.max(F.struct("score", "last_word")).alias("best"))
    return best.select(F.col("id").alias(id), F.col("item_id").alias(item), "best.score", "best.last_word")
