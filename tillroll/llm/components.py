"""Connected components: in numpy for the rows of one task, in Spark joins for a whole graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.workspace import checkpoint_root


class Forest:
    """Components of n items; ``label`` holds each item's smallest fellow."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link left[k] with right[k] for every k."""
        while True:
            a, b = self.label[left], self.label[right]
            apart = a != b
            if not apart.any():
                return
            np.minimum.at(self.label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while True:
                shorter = self.label[self.label]
                if (shorter == self.label).all():
                    break
                self.label = shorter

    def join_close(self, rows: np.ndarray, cols: np.ndarray, close: np.ndarray) -> None:
        """Link rows[i] with cols[j] wherever close[i, j], touching each component pair only once."""
        while True:
            close = close & (self.label[rows][:, None] != self.label[cols][None, :])
            hit = np.flatnonzero(close.any(axis=1))
            if not len(hit):
                return
            self.join(rows[hit], cols[close[hit].argmax(axis=1)])


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], most_bytes: int | None = None) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``keys`` so that no group is cut in two.

    A group larger than ``most_bytes`` is cut after all, so it never has to fit in memory.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        last = None
        for k in keys:
            column = table.column(k)
            same = pc.fill_null(pc.equal(column, column[-1]), False) if column[-1].is_valid else pc.is_null(column)
            last = same if last is None else pc.and_(last, same)
        start = table.num_rows - pc.sum(last).as_py()
        if start or held and any(held[-1].column(k)[-1] != table.column(k)[0] for k in keys):
            whole = pa.concat_tables([*held, table.slice(0, start)])
            held = []
            if whole.num_rows:
                yield whole.combine_chunks()
        held.append(table.slice(start))
        if most_bytes and sum(t.nbytes for t in held) > most_bytes:
            yield pa.concat_tables(held).combine_chunks()
            held = []
    if held:
        yield pa.concat_tables(held).combine_chunks()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of a graph given as edges (a, b).

    Alternates two steps until nothing changes: every node points its larger neighbours at the
    smallest one it knows, then its smaller ones. The edges never outgrow the input, the smallest
    neighbour comes from a partial aggregate, and a node with many edges meets its minimum in a
    join that adaptive execution can split. Nodes without edges are not returned.
    """
    checkpoint_root(edges.sparkSession)
    star = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        digest = tuple(star.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if digest == seen or not digest[0]:
            break
        seen = digest
        both = star.union(star.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        star = small.union(low).distinct().checkpoint()
    roots = star.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return star.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
