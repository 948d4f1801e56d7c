"""Near-duplicate documents by SimHash.

A fingerprint takes a bit of each 64-bit shingle hash by majority vote. Two fingerprints link if
they differ in at most ``radius`` bits, and documents are grouped by chains of links.

Finding the links exactly:

- Cut into ``radius + 1`` blocks, two linked fingerprints agree in one block at least, so only
  fingerprints that share a block's value need comparing.
- Each such set is dealt into shards by Hamming distance to a vantage point. Distances of linked
  fingerprints differ by ``radius`` at most (the triangle inequality), so a fingerprint that close
  to the lower edge of its shard also visits the shard below.
- Within a shard a vantage-point tree goes on splitting, with the same bound to prune branches.

Each task hands on a spanning forest of the links it finds, never all pairs.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import Forest, connected_components, whole_groups
from tillroll.sources.workspace import checkpoint_root

SHARD_WIDTH = 8
LEAF_PAIRS = 1 << 20
SMALL_GROUP = 24


def simhash(text: str | None, width: int = 3) -> int:
    """Signed 64-bit fingerprint of the word shingles of a text; 0 for one without words.

    Words are split at ASCII white space after lower-casing A-Z. A text of fewer than ``width``
    words is one shingle. Shingles are counted as often as they occur.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    first, last = (starts, ends) if len(words) < width else (starts[: len(words) - width + 1], ends[width - 1 :])
    if len(words) < width:
        first, last = starts[:1], ends[-1:]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(first), 8192):
        hashes = [digest(joined[a:b], 42) for a, b in zip(first[k : k + 8192].tolist(), last[k : k + 8192].tolist())]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(first), bitorder="little").view("<i8")[0])


def fingerprint(text: str, width: int = 3) -> Column:
    """Column expression for :func:`simhash`."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return of(F.col(text))


def _tree(prints: np.ndarray, home: np.ndarray, others: np.ndarray, radius: int, forest: Forest) -> None:
    """Link ``home`` items with close ``others``, both given as positions in ``prints``."""
    if not len(home) or not len(others):
        return
    if len(home) * len(others) <= LEAF_PAIRS or len(home) == 1:
        for k in range(0, len(others), LEAF_PAIRS):
            cols = others[k : k + LEAF_PAIRS]
            close = np.bitwise_count(prints[home][:, None] ^ prints[cols][None, :]) <= radius
            forest.join_close(home, cols, close)
        return
    vantage = prints[home[len(home) // 2]]
    near, far = np.bitwise_count(prints[home] ^ vantage).astype(int), np.bitwise_count(prints[others] ^ vantage).astype(int)
    cut = int(np.median(near))
    inner = near <= cut
    if inner.all():  # a dense cluster: no distance tells its members apart, so halve it as it is
        half = len(home) // 2
        _tree(prints, home[:half], others, radius, forest)
        _tree(prints, home[half:], others, radius, forest)
        return
    _tree(prints, home[inner], others[far <= cut + radius], radius, forest)
    _tree(prints, home[~inner], others[far > cut - radius], radius, forest)


def _shard_links(radius: int):
    def links(batches):
        for table in whole_groups(batches, ["part", "value", "shard"]):
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            visits = table.column("visits").to_numpy(zero_copy_only=False)
            key = np.stack([table.column(k).to_numpy() for k in ("part", "value", "shard")])
            starts = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)]))
            sizes = np.diff(np.append(starts, len(prints)))
            group = np.repeat(np.arange(len(starts)), sizes)
            forest = Forest(len(prints))
            small = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes))
            for lag in range(1, SMALL_GROUP):
                a, b = small[:-lag], small[lag:]
                same = group[a] == group[b]
                if not same.any():
                    break
                a, b = a[same], b[same]
                close = np.bitwise_count(prints[a] ^ prints[b]) <= radius
                forest.join(a[close], b[close])
            for k in np.flatnonzero(sizes > SMALL_GROUP):
                members = np.arange(starts[k], starts[k] + sizes[k])
                _tree(prints, members[~visits[members]], members, radius, forest)
            moved = np.flatnonzero(forest.label != np.arange(len(prints)))
            yield pa.RecordBatch.from_pydict(
                {"a": prints[moved].view(np.int64), "b": prints[forest.label[moved]].view(np.int64)}
            )

    return links


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``radius`` bits of each other, directly
    or through others. ``prints`` holds distinct values in a column ``fingerprint``."""
    bits, blocks = F.col("fingerprint"), radius + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = F.array(*[
        F.struct(
            F.lit(k).alias("part"),
            F.shiftrightunsigned(bits, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1 if hi - lo < 64 else -1)).cast("long").alias("value"),
        )
        for k, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ])
    far = F.bit_count(bits.bitwiseXOR(F.xxhash64("part", "value")))
    home, below = F.floor(far / SHARD_WIDTH), F.floor((far - radius) / SHARD_WIDTH)
    dealt = (
        prints.select("fingerprint", F.inline(parts))
        .withColumn("shards", F.when(home == below, F.array(home)).otherwise(F.array(home, below)))
        .select("fingerprint", "part", "value", F.posexplode("shards").alias("k", "shard"))
        .select("fingerprint", "part", "value", F.col("shard").cast("int").alias("shard"), (F.col("k") > 0).alias("visits"))
    )
    return (
        dealt.repartition("part", "value", "shard")
        .sortWithinPartitions("part", "value", "shard")
        .mapInArrow(_shard_links(radius), "a long, b long")
    )


def _members(docs: DataFrame, id: str, text: str, width: int, radius: int) -> DataFrame:
    checkpoint_root(docs.sparkSession)
    marked = docs.select(
        F.col(id).alias("id"), F.xxhash64(text).alias("content"), fingerprint(text, width).alias("fingerprint")
    ).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = connected_components(fingerprint_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    member = prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(member.join(named, "component").drop("first_id"), "fingerprint")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that chains of links reach, its own included.

    Null, empty and blank texts have fingerprint zero and link like any other. Repeated rows and
    rows that share an id each count as a document. ``component_id`` is null only if a whole group
    has null ids. Further columns are left out.
    """
    return _members(docs, id, text, width, radius).select(
        F.col("id").alias(id), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """The documents left when one of each group of near duplicates stays: that with the smallest
    id (null ids last), among rows of one id that with the smallest text hash. All columns stay."""
    kept = (
        _members(docs, id, text, width, radius)
        .groupBy("component")
        .agg(F.min(F.struct(F.col("id").isNull(), "id", "content")).alias("kept"))
        .select(F.col("kept.id").alias("__id"), F.col("kept.content").alias("__kept"))
    )
    keyed = docs.withColumn("__content", F.xxhash64(text))
    same = F.col(id).eqNullSafe(F.col("__id")) & (F.col("__content") == F.col("__kept"))
    return keyed.join(kept, same, "left_semi").dropDuplicates([id, "__content"]).drop("__content")
