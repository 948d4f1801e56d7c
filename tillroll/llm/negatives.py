"""Mining hard negatives: rows of another label that score close to an anchor's positives.

Scores are inner products of integers, so they are exact and the same on every run. Every search is a
threshold algorithm over sorted lists. A task holds part of the rows with one list per dimension, sorted
by that dimension's component. For an anchor it reads all lists from the end that its component's
sign prefers, scores each row it meets in full, and knows from the last components read how much any
unseen row can score at most. It stops once that is strictly below what the search still looks for.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.workspace import checkpoint_root

#: Most rows of a task's lists, and most anchors that one task searches for.
BLOCK = 1 << 16
#: Rows below which lists are not split further for the sake of more tasks.
SMALL = 1 << 11
FIRST_DEPTH = 32
#: The components that can be scored exactly in 64 bits.
LARGEST = 1 << 26


class Lists:
    """Rows of integers with their sorted access lists."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.order = np.argsort(rows, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(rows.T, self.order, axis=1)

    def top(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest, highest score), the places and scores of the first ``k`` allowed
        rows inside it: higher scores first, then earlier rows."""
        n = len(self.rows)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        scores, seen, depth = np.zeros(n, self.rows.dtype), np.zeros(n, bool), 0
        while True:
            deeper = min(n, 4 * depth or FIRST_DEPTH)
            met = np.zeros(n, bool)
            if deeper == n:
                met[:] = True
            else:
                met[self.order[up, n - deeper : n - depth]] = True
                met[self.order[down, depth:deeper]] = True
            new = np.flatnonzero(met & allowed & ~seen)
            scores[new] = self.rows[new] @ anchor
            seen[new] = True
            depth = deeper
            place = np.flatnonzero(seen)
            place = place[np.argsort(-scores[place], kind="stable")]
            ranked = -scores[place]
            found = []
            for low, high in windows:
                start, end = np.searchsorted(ranked, -high, "left"), np.searchsorted(ranked, -low, "right")
                found.append(place[start : min(end, start + k)])
            if depth == n:
                break
            unseen = self.sorted[up, n - depth] @ anchor[up] + self.sorted[down, depth - 1] @ anchor[down]
            if all(unseen < (scores[f[-1]] if len(f) == k else low) for f, (low, _) in zip(found, windows)):
                break
        return [(f, scores[f]) for f in found]


def _search(k: int, percent: tuple[int, int] | None):
    def bounds(score: int) -> tuple[int, int]:
        """The whole scores s with percent[0] * score <= 100 * s <= percent[1] * score, or all."""
        return (-(-score * percent[0] // 100), score * percent[1] // 100) if percent else (-(1 << 62), 1 << 62)

    def matrix(rows: pa.Table) -> np.ndarray:
        flat = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(rows.num_rows, -1)

    def search(table: pa.Table) -> pa.Table:
        codes = table.column("label").combine_chunks().dictionary_encode().indices
        table = table.append_column("code", codes).sort_by("id")
        asks, rows = table.filter(table.column("asks")), table.filter(pc.invert(table.column("asks")))
        out = [(np.zeros(0, np.int64),) * 4]
        if asks.num_rows and rows.num_rows:
            anchors, vectors = matrix(asks), matrix(rows)
            # Doubles hold every sum exactly up to 2^53 and multiply faster than integers.
            if int(np.abs(anchors).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1]) < 1 << 53:
                anchors, vectors = anchors.astype(np.float64), vectors.astype(np.float64)
            lists, ids, labels = Lists(vectors), rows.column("id").to_numpy(), rows.column("code").to_numpy()
            for anchor, own, code, windows in zip(anchors, asks.column("id").to_pylist(), asks.column("code").to_pylist(), asks.column("windows").to_pylist()):
                allowed = labels != code if percent else (labels == code) & (ids != own)
                for w, (places, scores) in zip(windows, lists.top(anchor, allowed, [bounds(w["score"]) for w in windows], k)):
                    n = len(places)
                    out.append((np.full(n, own), np.full(n, w["for_id"]), ids[places], scores.astype(np.int64)))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*out)], ["anchor_id", "for_id", "id", "score"])

    return search


def _first(rows: DataFrame, asks: DataFrame, n_rows: int, n_asks: int, k: int, percent: tuple[int, int] | None = None) -> DataFrame:
    """For each anchor and each of its positives, the first ``k`` rows of another label that score
    within ``percent`` of the positive; without ``percent``, the first ``k`` other rows of the anchor's label.
    ``place`` counts them from 1.

    Rows and anchors are dealt in blocks, and each pair of blocks is searched by one task.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(-(-n_rows // BLOCK), min(tasks, -(-n_rows // SMALL)), 1)
    ask_blocks = max(-(-n_asks // BLOCK), 1)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    windows = "array<struct<for_id: long, score: long>>"
    dealt = rows.select("id", "label", "vector", F.lit(None).cast(windows).alias("windows"), F.lit(False).alias("asks"), block(row_blocks).alias("rows_of"), every(ask_blocks).alias("asks_of"))
    dealt = dealt.unionByName(asks.select("id", "label", "vector", F.col("windows").cast(windows), F.lit(True).alias("asks"), every(row_blocks).alias("rows_of"), block(ask_blocks).alias("asks_of")))
    found = dealt.withColumn("size", F.size("vector")).groupBy("size", "rows_of", "asks_of").applyInArrow(_search(k, percent), "anchor_id long, for_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "for_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def mine(
    vectors: DataFrame, anchors: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` selects, searched among all rows.

    Components count as floor(``scale`` * x), and a row's score is its inner product with the anchor.
    An anchor's positives are its first ``positives`` other rows of the same label. For each, this
    returns the first ``negatives`` rows of another label that score ``low`` to ``high`` percent of the
    positive: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Higher scores come first, ties by smaller id.

    Rows with a null id or label take no part, nor do null or empty vectors, vectors with a null or non-finite
    component or with one too large for exact scores (2^26 after scaling). Vectors compare with those
    of their own length. Of several rows with one id, that with the smallest label and vector counts.
    Further columns are left out.
    """
    checkpoint_root(vectors.sparkSession)
    v = F.col(vector)
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = (
        vectors.where(usable & (F.size(v) > 0) & F.col(id).isNotNull() & F.col(label).isNotNull())
        .select(F.col(id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
        .select("id", "row.*")
        .checkpoint()
    )
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    asks = rows.where("anchor")
    near = (
        _first(rows, asks.withColumn("windows", F.array(F.struct(F.lit(0), F.lit(0)))), n_rows, n_anchors, positives)
        .select(F.col("anchor_id").alias("id"), F.col("id").alias("for_id"), "score")
        .checkpoint()
    )
    windows = near.where("score >= 0").groupBy("id").agg(F.collect_list(F.struct("for_id", "score")).alias("windows"))
    found = _first(rows, asks.join(windows, "id"), n_rows, n_anchors, negatives, (low, high))
    near = near.select(F.col("id").alias("anchor_id"), "for_id", F.col("score").alias("positive_score"))
    return found.join(near, ["anchor_id", "for_id"]).select(
        "anchor_id", F.col("for_id").alias("positive_id"), F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
