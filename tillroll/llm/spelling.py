"""Grouping words with their spelling variants.

Two words are near if they differ by exactly one inserted, deleted or replaced code point. Cut a word
in two: a near word then has either its second half or its first half unchanged. So each task holds
part of the vocabulary as an FM-index, the sorted suffixes of all its words in the form of a
Burrows-Wheeler transform. A search narrows the range of suffix ranks letter by letter from the end of
the word: the second half exactly, then the first half with one error at every possible place. The
same search over the vocabulary read backwards covers the words whose first half is unchanged.

Words meet by a hash of the half they must share. A half that very many words share is dealt out in
slices, and every pair of slices is a group of its own, so no task's work depends on how common it is.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.workspace import checkpoint_root

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of a slice, and so the most that a task indexes or looks up at once.
SLICE = 1 << 16
#: Pairs of a search state and a letter that are tried at once.
STATES = 1 << 22


def words(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (id, word) for every run of Latin letters in the texts, A to Z in lower case.
    Null texts have none."""
    runs = docs.select(F.col(id).alias(id), F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    ascii_only = F.octet_length("word") == F.length("word")
    return runs.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


class Index:
    """FM-index of distinct words in code-point order."""

    def __init__(self, listed: list[str]):
        self.n_words = len(listed)
        sizes = np.array([len(w) for w in listed], np.int64)
        ends = np.cumsum(sizes + 1) - 1
        codes = np.frombuffer("".join(listed).encode("utf-32-le", "surrogatepass"), "<u4")
        self.letters, symbols = np.unique(codes, return_inverse=True)
        text = np.zeros(len(codes) + len(listed), np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = symbols + 1
        self.size = len(text)
        order = self._suffix_order(text, ends)
        # Places of each symbol before the sorted suffixes, one symbol after the other. The place of
        # (symbol, rank) in this list is the rank of the range that the symbol in front leads to.
        self.before = np.sort(text[order - 1] * self.size + np.arange(self.size))

    def _suffix_order(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Positions of all suffixes in order, by doubling the length that is sorted. Word ends rank
        first and among themselves by word, so equal suffixes stand in the order of their words."""
        rank = text + self.n_words - 1
        rank[ends] = np.arange(self.n_words)
        step = 1
        while True:
            key = rank * (self.size + self.n_words + len(self.letters) + 2)
            key[:-step] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            if new[-1] == self.size - 1:
                return order
            rank = np.empty_like(new)
            rank[order] = new
            step *= 2

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Symbols of code points; a symbol without suffixes for those that no word has."""
        at = np.searchsorted(self.letters, codes)
        known = at < len(self.letters)
        known[known] = self.letters[at[known]] == codes[known]
        return np.where(known, at + 1, len(self.letters) + 1)

    def before_rank(self, symbol: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.before, symbol * self.size + rank)

    def near(self, asked: list[str], head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asked, indexed) of positions of near words that differ within the first ``head``
        code points of the asked one and agree in all that follow."""
        sizes = np.array([len(w) for w in asked], np.int64)
        starts = np.cumsum(sizes) - sizes
        codes = self.symbols(np.frombuffer("".join(asked).encode("utf-32-le", "surrogatepass"), "<u4"))

        # States: the asked word, its code points still to match, and a range of suffix ranks.
        word, left = np.arange(len(asked)), sizes.copy()
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), self.n_words, np.int64)
        exact = (word[:0],) * 4
        while len(word):
            done = left == head[word]
            exact = tuple(np.concatenate(x) for x in zip(exact, (word[done], left[done], low[done], high[done])))
            word, left, low, high = self._matched(codes, starts, word[~done], left[~done], low[~done], high[~done])

        found = []
        wrong = (word[:0],) * 4
        while len(exact[0]) or len(wrong[0]):
            word, left, low, high = wrong
            done = left == 0
            # All words that begin here: the range of the mark before their first letter.
            first, last = (self.before_rank(0, x[done]) for x in (low, high))
            whole = last > first
            found.append(np.stack([word[done][whole], first[whole]]))
            wrong = self._matched(codes, starts, word[~done], left[~done], low[~done], high[~done])
            wrong = tuple(np.concatenate(x) for x in zip(wrong, self._one_error(codes, starts, *exact)))
            word, left, low, high = exact
            more = left > 0
            exact = self._matched(codes, starts, word[more], left[more], low[more], high[more])
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pairs[0], pairs[1]

    def _matched(self, codes, starts, word, left, low, high):
        """The states one letter further, where the letter before fits."""
        symbol = codes[starts[word] + left - 1] if len(word) else word
        low, high = self.before_rank(symbol, low), self.before_rank(symbol, high)
        alive = high > low
        return word[alive], left[alive] - 1, low[alive], high[alive]

    def _one_error(self, codes, starts, word, left, low, high):
        """The states after an error at this place: a letter more, another letter or a letter less."""
        any_letter = np.arange(1, len(self.letters) + 1)
        found = [(word[:0],) * 4]
        at_once = max(1, STATES // len(any_letter))
        for k in range(0, len(word), at_once):
            part = slice(k, k + at_once)
            lows, highs = (self.before_rank(any_letter[None, :], x[part, None]) for x in (low, high))
            state, letter = np.nonzero(highs > lows)
            found.append((state + k, letter, lows[state, letter], highs[state, letter]))
        state, letter, lows, highs = (np.concatenate(x) for x in zip(*found))
        more = word[state], left[state], lows, highs
        inner = np.flatnonzero(left > 0)
        expected = np.zeros(len(word), np.int64)
        expected[inner] = codes[starts[word[inner]] + left[inner] - 1]
        other = (left[state] > 0) & (letter + 1 != expected[state])
        replaced = more[0][other], more[1][other] - 1, more[2][other], more[3][other]
        less = word[inner], left[inner] - 1, low[inner], high[inner]
        return tuple(np.concatenate(x) for x in zip(more, replaced, less))


def _nearest(table: pa.Table) -> pa.Table:
    """For each word asked in a group: how many near words the group has, and the most frequent."""
    asked, indexed = (table.filter(table.column(k)) for k in ("asked", "indexed"))
    backwards = table.column("backwards")[0].as_py()
    turn = slice(None, None, -1 if backwards else 1)
    counted = sorted({(w[turn], w, n) for w, n in zip(indexed.column("word").to_pylist(), indexed.column("n").to_pylist())})
    queries = sorted(set(asked.column("word").to_pylist()))
    out = {"word": [], "n_near": [], "best": []}
    if counted and queries:
        listed = [x[0] for x in counted]
        half = np.array([len(w) // 2 for w in queries])
        # What both searches find counts in the forward one: these words also share their second half.
        head = np.array([len(w) for w in queries]) - half if backwards else half
        ask, hit = Index(listed).near([w[turn] for w in queries], head)
        best, number = {}, {}
        for q, k in zip(ask.tolist(), hit.tolist()):
            word, (_, other, n) = queries[q], counted[k]
            if backwards and other.endswith(word[len(word) // 2 :]):
                continue
            number[word] = number.get(word, 0) + 1
            best[word] = min(best.get(word, (0, "")), (-n, other))
        out = {"word": list(number), "n_near": list(number.values()), "best": [{"less": best[w][0], "word": best[w][1]} for w in number]}
    return pa.table(out, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best", pa.struct([("less", pa.int64()), ("word", pa.string())]))]))


def _dealt(vocabulary: DataFrame, n_words: int, size: int) -> DataFrame:
    """The vocabulary in groups of bounded size, in which every near pair meets at least once.

    A word is asked under its own half. A near word may be one code point shorter or longer, so words
    are indexed under the halves that such words would have.
    """
    half = F.floor(F.length("word") / 2)
    keys = F.array_distinct(F.array(F.floor((F.length("word") - 1) / 2), half, F.floor((F.length("word") + 1) / 2)))
    entry = lambda length, asked: F.struct(length.cast("int").alias("length"), F.lit(asked).alias("asked"))
    entries = F.concat(F.array(entry(half, True)), F.transform(keys, lambda k: entry(k, False)))
    bins = -(-8 * n_words // size)
    shared = F.when(F.col("backwards"), F.reverse(F.substring("word", F.lit(1), F.col("length")))).otherwise(F.expr("right(word, length)"))
    rows = (
        vocabulary.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
        .select("word", "n", "backwards", F.inline(entries))
        .withColumn("bin", F.pmod(F.xxhash64("length", shared), F.lit(bins)))
    )
    slices = rows.groupBy("backwards", "bin").agg(
        F.ceil(F.count_if("asked") / size).alias("asks"), F.ceil(F.count_if(~F.col("asked")) / size).alias("indexes")
    )
    own = F.xxhash64("word", F.lit("slice"))
    across = F.when(F.col("asked"), F.col("indexes")).otherwise(F.col("asks"))
    return (
        rows.join(slices, ["backwards", "bin"])
        .withColumn("mine", F.pmod(own, F.greatest(F.when(F.col("asked"), F.col("asks")).otherwise(F.col("indexes")), F.lit(1))))
        .where(across > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), across - 1)))
        .select(
            "word", "n", "backwards", "bin", "asked", (~F.col("asked")).alias("indexed"),
            F.when(F.col("asked"), F.col("mine")).otherwise(F.col("other")).alias("ask_slice"),
            F.when(F.col("asked"), F.col("other")).otherwise(F.col("mine")).alias("index_slice"),
        )
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each round doubles the steps taken."""
    roots = forms.select("word", F.coalesce("form", "word").alias("root")).checkpoint()
    while True:
        onward = roots.where("word <> root").select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return roots


def variants(occurrences: DataFrame, word: str = "word", shortest: int = 5, least: int = 3, ratio: int = 2, size: int = SLICE) -> DataFrame:
    """Distinct words with their likely correct forms, from one row per occurrence of a word.

    Counts words of at least ``shortest`` code points (2 or more) that occur ``least`` times or more.
    Returns ``word``, ``form`` (its most frequent near word, ties to the first in code-point order, if
    at least ``ratio`` times as frequent; else null), ``root`` (the end of the chain of forms, the word
    itself without one), ``n``, ``n_near`` (number of near words) and ``form_n`` (the form's n or null).
    Null words do not count. Further columns are left out. ``ratio`` must be above 1.
    """
    checkpoint_root(occurrences.sparkSession)
    counted = occurrences.select(F.col(word).alias("word")).where(F.length("word") >= max(shortest, 2))
    vocabulary = counted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least).checkpoint()
    found = (
        _dealt(vocabulary, max(vocabulary.count(), 1), size)
        .groupBy("backwards", "bin", "ask_slice", "index_slice")
        .applyInArrow(_nearest, "word string, n_near long, best struct<less: long, word: string>")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )
    often: Column = -F.col("best.less") >= ratio * F.col("n")
    formed = vocabulary.join(found, "word", "left").select(
        "word", F.when(often, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, -F.col("best.less")).alias("form_n")
    ).checkpoint()
    return formed.join(_roots(formed), "word").select("word", "form", "root", "n", "n_near", "form_n")
