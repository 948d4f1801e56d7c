"""Near words and forms against all possible edits of every word."""

import random
from collections import Counter

from tillroll.llm import spelling


def near_words(word, letters):
    """Every string one edit away from the word."""
    for k in range(len(word) + 1):
        yield word[:k] + word[k + 1 :]
        for c in letters:
            yield word[:k] + c + word[k:]
            yield word[:k] + c + word[k + 1 :]


def plain_variants(counts):
    form, near, letters = {}, {}, set("".join(counts))
    for w, n in counts.items():
        others = {v for v in near_words(w, letters) if v in counts} - {w}
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        near[w], form[w] = len(others), best if best and counts[best] >= 2 * n else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], near[w], counts.get(form[w]))
    return out


def made_up_words(seed, n, letters, longest):
    rng = random.Random(seed)
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(5, longest))) for _ in range(n)]
    for w in list(made):
        k = rng.randrange(len(w))
        made += [w[:k] + w[k + 1 :], w[:k] + rng.choice(letters) + w[k:], w[:k] + rng.choice(letters) + w[k + 1 :]]
    return [w for w in made for _ in range(rng.choice([1, 3, 4, 9, 20]))]


def test_against_all_edits(spark):
    listed = made_up_words(1, 60, "abcdé", 12) + made_up_words(2, 60, "ab", 8) + ["x" * 3000] * 3 + ["x" * 3001] * 7 + ["y𝒳yyy"] * 3 + ["yyyyy"] * 6
    rows = spark.createDataFrame([(w, 1) for w in listed + [None, "ab", ""] * 5], "word string, n int")
    expected = plain_variants({w: n for w, n in Counter(listed).items() if n >= 3 and len(w) >= 5})
    assert sum(v[0] is not None for v in expected.values()) > 50 and any(v[0] != v[1] for v in expected.values() if v[0])
    for size in (1 << 16, 40):  # the small one cuts every common half into slices
        got = spelling.variants(rows, size=size).collect()
        assert {r.word: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert spelling.variants(rows.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ab-cd ÉCOLE x1y\nπz", "w"), (2, None, "w"), (3, "", "w"), (4, "12", "w")], "doc_id long, text string, word string")
    assert [tuple(r) for r in spelling.words(docs).collect()] == [(1, w) for w in ("ab", "cd", "École", "x", "y", "z")]
