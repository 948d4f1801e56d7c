"""Near-duplicate embeddings, found exactly by a join on low-dimensional subspaces.

Unit vectors with a cosine of at least c lie within a squared distance of 2 - 2c. After a rotation
that spreads every vector over all axes, the axes are cut into blocks. Were a pair further apart in
every block than the block's proportional share of that distance, it would be too far apart in all.
So each block is range-joined under its share: its points fall into grid cells, and points near the
edge of a cell visit the neighbouring cells in reach. Pairs that meet are then compared in full.

A pair counts in the first block that brings it together. Tasks hand on link counts and a spanning
forest, never all pairs, and equal vectors are folded into one before the join.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import Forest, connected_components, whole_groups
from tillroll.sources.workspace import checkpoint_root

BLOCK_AXES = 4
TILE = 2048


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors turned by a fixed random rotation (sign flips and a Walsh-Hadamard transform,
    padded to a power of two). A row comes out the same whatever rows stand beside it."""
    wide = max(BLOCK_AXES, 1 << (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), wide))
    out[:, : vectors.shape[1]] = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
    for turn in range(2):
        out *= np.random.default_rng(7 + turn).choice([-1.0, 1.0], wide)
        half = 1
        while half < wide:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), wide)
            half *= 2
        out /= np.sqrt(wide)
    return out


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Rows of a binary column that holds ``size`` 32-bit floats each."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, "<f4").reshape(-1, size).astype(np.float64)


def _deal(share: float):
    """Sends each vector to its cell in every block, and to cells after it that are in reach."""
    reach = np.sqrt(share) * (1 + 1e-9)
    subsets = [s for n in range(1, BLOCK_AXES + 1) for s in combinations(range(BLOCK_AXES), n)]
    place = np.int64(1) << np.int64(15) * np.arange(BLOCK_AXES)[::-1]

    def deal(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                turned = rotate(_matrix(rows.column("vector"), size))
                parts = turned.shape[1] // BLOCK_AXES
                width = 2 * reach * np.sqrt(1 / parts)
                for part in range(parts):
                    at = turned[:, part * BLOCK_AXES : (part + 1) * BLOCK_AXES] / width
                    cell = np.floor(at).astype(np.int64)
                    side = np.where(at - cell < 0.5, -1, 1)
                    gap = np.minimum(at - cell, 1 - (at - cell))
                    code = (cell + (1 << 14)) @ place
                    take, cells, visits = [np.arange(len(at))], [code], [np.zeros(len(at), bool)]
                    for s in map(list, subsets):
                        move = side[:, s] @ place[s]
                        near = np.flatnonzero(((gap[:, s] ** 2).sum(axis=1) <= 0.25 * (1 + 1e-9)) & (move > 0))
                        take.append(near)
                        cells.append((code + move)[near])
                        visits.append(np.ones(len(near), bool))
                    out = rows.take(pa.array(np.concatenate(take)))
                    n = out.num_rows
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, part, np.int32)), pa.array(np.concatenate(cells)), pa.array(np.concatenate(visits)), *out.columns],
                        ["part", "cell", "visits", *out.schema.names],
                    )

    return deal


def _compare(threshold: float):
    share = 2 - 2 * threshold

    def pairs_of(unit, single, turned, home, others, part):
        """Pairs of the cell at or above the threshold that no earlier block has brought together."""
        for a in range(0, len(home), TILE):
            for b in range(0, len(others), TILE):
                rows, cols = home[a : a + TILE], others[b : b + TILE]
                i, j = np.nonzero(single[rows] @ single[cols].T >= threshold - 1e-5)
                i, j = rows[i], cols[j]
                once = i < j
                i, j = i[once], j[once]
                budget = share * BLOCK_AXES / turned.shape[1] * (1 + 1e-9)
                for k in range(part + 1):
                    axes = slice(k * BLOCK_AXES, (k + 1) * BLOCK_AXES)
                    met = ((turned[i, axes] - turned[j, axes]) ** 2).sum(axis=1) <= budget
                    i, j = (i[met], j[met]) if k == part else (i[~met], j[~met])
                close = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
                yield i[close], j[close]

    def compare(batches):
        for table in whole_groups(batches, ["size", "part", "cell"]):
            key, count = table.column("key").to_numpy(), table.column("copies").to_numpy()
            visits = table.column("visits").to_numpy(zero_copy_only=False)
            groups = np.stack([table.column(k).to_numpy().astype(np.int64) for k in ("size", "part", "cell")])
            starts = np.flatnonzero(np.concatenate([[True], (groups[:, 1:] != groups[:, :-1]).any(axis=0)]))
            out = [(np.zeros(0, np.int64),) * 3]
            for start, end in zip(starts, np.append(starts[1:], len(key))):
                if end - start < 2 or visits[start]:
                    continue
                vectors = _matrix(table.column("vector").slice(start, end - start), int(groups[0, start]))
                unit = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
                single = unit.astype(np.float32)
                members = np.arange(end - start)
                home = members[~visits[start:end]]
                forest, links = Forest(len(members)), np.zeros(len(members), np.int64)
                copies, turned = count[start:end], rotate(vectors)
                for i, j in pairs_of(unit, single, turned, home, members, int(groups[1, start])):
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    forest.join(i, j)
                own = key[start:end]
                linked, moved = np.flatnonzero(links), np.flatnonzero(forest.label != members)
                out.append((own[linked], own[linked], links[linked]))
                out.append((own[moved], own[forest.label[moved]], np.zeros(len(moved), np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b", "links"])

    return compare


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null, not zero, every component finite."""
    v = F.col(vector)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(v, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with a cosine of at least
    ``threshold``), ``component_id`` (the smallest id that links reach, its own included) and
    ``kept``, true for the vector that names its group.

    Null, zero and non-finite vectors link with nothing, nor do vectors of different lengths.
    Repeated rows are vectors of their own. Further columns are left out.
    """
    checkpoint_root(vectors.sparkSession)
    # Adding zero turns -0.0 into 0.0.
    same = F.transform(F.col(vector), lambda x: x.cast("float") + F.lit(0).cast("float"))
    rows = vectors.select(F.col(id).alias("id"), F.when(usable(vector), same).alias("v")).withColumn("key", F.when(F.col("v").isNotNull(), F.xxhash64("v")))
    folded = (
        rows.where("key IS NOT NULL").groupBy("v", "key").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    )
    packed = folded.select("key", "copies", F.size("v").alias("size"), F.col("v").alias("vector")).mapInArrow(_pack, "key long, copies long, size int, vector binary")
    found = (
        packed.mapInArrow(_deal(2 - 2 * threshold), "part int, cell long, visits boolean, key long, copies long, size int, vector binary")
        .repartition("size", "part", "cell")
        .sortWithinPartitions("size", "part", "cell", "visits")
        .mapInArrow(_compare(threshold), "a long, b long, links long")
        .checkpoint()
    )
    links = found.where("a = b").groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    linked = connected_components(found.where("a <> b").select("a", "b")).withColumnRenamed("node", "key")
    member = folded.drop("v").join(links, "key", "left").join(linked, "key", "left").withColumn("component", F.coalesce("component", "key"))
    named = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = member.join(named, "component").select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(groups, "key", "left").select(
        F.col("id").alias(id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"),
    )


def _pack(batches):
    """Vectors as bytes, which move between processes at less cost than arrays."""
    for batch in batches:
        column = batch.column("vector")
        data = column.values.to_numpy(zero_copy_only=False).astype("<f4").tobytes()
        at = (column.offsets.to_numpy().astype(np.int64) * 4).tolist()
        packed = pa.array([data[a:b] for a, b in zip(at, at[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], packed], batch.schema.names)
