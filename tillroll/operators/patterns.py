"""Patterns that many groups share, such as products that customers buy one after another.

A group follows a pattern if it has the pattern's codes in order, each at a later time than the one
before. Patterns grow by one code a pass. Every pass walks each group again through the frequent patterns
found so far and counts the longer ones it follows. Only these counts are shuffled: what a group follows is
never stored, so disk and memory do not grow with the number of patterns per group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.workspace import join_path, work_dir

#: Steps tried at once, and different patterns counted before a task hands its counts on.
STEPS, HELD = 1 << 19, 1 << 21
TIME = (1 << 32) - 1


def _places(wanted: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands among the known ones, in order, and whether it is there."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def _followed(events: pa.ListArray, codes: int, levels: list[np.ndarray], tried: np.ndarray | None) -> Iterator[np.ndarray]:
    """The longest patterns that the groups follow, once for each group.

    A group lists its events in order, as code * 2**32 + time. A pattern is its place among those one
    code shorter, times ``codes``, plus its last code. ``levels`` has the frequent ones by length.
    """
    values, sizes = events.flatten().to_numpy(), events.value_lengths().to_numpy()
    group, time = np.repeat(np.arange(len(sizes)), sizes), values & TIME
    change = np.flatnonzero(np.diff(group * codes + (values >> 32), prepend=-1))  # a group's first event of each code
    code, first, last = values[change] >> 32, time[change], time[np.append(change[1:], len(values)) - 1]
    owner = group[change]
    start, count = np.searchsorted(owner, np.arange(len(sizes))), np.bincount(owner, minlength=len(sizes))
    moments = (np.repeat(np.arange(len(change)), np.diff(change, append=len(values))) << 32) + time

    def walk(owner: np.ndarray, pattern: np.ndarray, end: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        steps = np.cumsum(count[owner])
        cuts = np.unique(np.searchsorted(steps, np.arange(0, steps[-1] + STEPS, STEPS))) if len(steps) else []
        for a, b in zip(cuts, [*cuts[1:], len(steps)]):
            n = count[owner[a:b]]
            of = np.repeat(np.arange(a, b), n)
            to = np.arange(len(of)) + np.repeat(start[owner[a:b]] - np.cumsum(n) + n, n)
            later = last[to] > end[of]
            of, to = of[later], to[later]
            longer = pattern[of] * codes + code[to]
            if depth == len(levels):
                yield longer if tried is None else longer[_places(longer, tried)[1]]
                continue
            at, known = _places(longer, levels[depth])
            of, to, at = of[known], to[known], at[known]
            yield from walk(owner[of], at, moments[np.searchsorted(moments, (to << 32) + end[of], "right")] & TIME, depth + 1)

    yield from walk(owner, code, first, 0)


def _counted(codes: int, levels: list[np.ndarray], tried: np.ndarray | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for found in _followed(batch.column(0), codes, levels, tried):
                new, times = np.unique(found, return_counts=True)
                every, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
                keys, sums = every, np.bincount(at, np.concatenate([sums, times]), len(every)).astype(np.int64)
                if len(keys) > HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], ["pattern", "n"])
                    keys, sums = keys[:0], sums[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], ["pattern", "n"])

    return count


def frequent_patterns(events: DataFrame, group: str, code: str, share: float, time: Column | None = None, longest: int | None = None) -> tuple[dict[tuple[str, ...], int], int]:
    """Every pattern of up to ``longest`` codes that at least the ``share`` of all groups follow, with
    the number of these groups; and the number of all groups.

    ``time`` is a whole number from 0 to 2**32 - 1. Without it, a group has its codes in code-point order,
    so that patterns are sets. Rows without a code count only for the number of groups, and repeated rows
    change nothing. The frequent patterns themselves are held by the driver and by every task.
    """
    spark, folder = events.sparkSession, work_dir(events.sparkSession, "patterns")
    wanted = [F.col(group).alias("group"), F.col(code).alias("code"), *([] if time is None else [time.alias("time")])]
    events.select(*wanted).write.parquet(join_path(folder, "events"))
    events = spark.read.parquet(join_path(folder, "events"))
    total = events.agg(F.count_distinct("group")).first()[0]
    least, events = share * total, events.dropna()
    single = events.groupBy("code").agg(F.count_distinct("group").alias("n")).where(F.col("n") >= least).collect()
    names = sorted((r.code for r in single), key=lambda c: c.encode())
    patterns = {(r.code,): r.n for r in single}
    if not names or longest == 1:
        return patterns, total
    numbered = spark.createDataFrame([*zip(names, range(len(names)))], "code string, id long").coalesce(1)
    event = F.shiftleft("id", 32) + (F.col("id") if time is None else F.col("time"))
    listed = events.join(F.broadcast(numbered), "code").groupBy("group").agg(F.array_sort(F.collect_set(event)).alias("events"))
    listed.select("events").write.parquet(join_path(folder, "groups"))
    groups = spark.read.parquet(join_path(folder, "groups"))

    frequent, levels, tried = [(i,) for i in range(len(names))], [], None
    while frequent and len(frequent[0]) != longest:
        counts = groups.mapInArrow(_counted(len(names), levels, tried), "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
        found = sorted(counts.where(F.col("n") >= least).collect())
        frequent = [(*frequent[r.pattern // len(names)], r.pattern % len(names)) for r in found]
        patterns.update({tuple(names[i] for i in p): r.n for p, r in zip(frequent, found)})
        levels.append(np.array([r.pattern for r in found], np.int64))
        # A longer pattern can only be frequent if it is so without its first code, too.
        next_codes = {}
        for p in frequent:
            next_codes.setdefault(p[:-1], []).append(p[-1])
        tried = np.array([i * len(names) + c for i, p in enumerate(frequent) for c in next_codes.get(p[1:], ())], np.int64)
        if not len(tried):
            break
    return patterns, total
