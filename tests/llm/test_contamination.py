import random

from tillroll.llm.contamination import align, find_items, prepare


def plain_align(a, b):
    """Smith-Waterman over the whole matrix."""
    rows = [[0] * (len(b) + 1)]
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(0, rows[-1][j] + (1 if x == y else -1), rows[-1][j + 1] - 1, row[j] - 1))
        rows.append(row)
    return max(map(max, rows))


def test_alignment_score():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(1, 12))] for _ in range(2))
        block = prepare([(0, " ".join(a)), (1, " ".join(b))])
        assert align(*block.items)[0] == plain_align(a, b)


def test_copies_and_edited_copies(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(4000)]
    draw = lambda n: rng.choices(words, k=n)
    item, leaked = draw(50), draw(40)
    edited = item[:12] + ["new"] + item[13:25] + item[27:40] + ["more", "words"] + item[40:]
    docs = [(k, " ".join(draw(200))) for k in range(40)]
    docs += [(100, " ".join(draw(90) + edited + draw(90))), (101, ", ".join(item).upper()), (102, " ".join(draw(50_000) + item)), (103, None), (104, "")]
    docs += [(200 + k, " ".join(draw(9) + leaked + draw(9))) for k in range(60)]
    docs += [(101, "repeated id"), (None, " ".join(item))]
    items = [(1, " ".join(item)), (2, " ".join(leaked)), (3, None), (4, "too short"), (5, " ".join(draw(30))), (6, " ".join(item))]
    got = find_items(
        spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, score double"),
        spark.createDataFrame(items, "item_id long, text string"),
        block_items=4,
    ).collect()
    pairs = {(r.doc_id, r.item_id): r.score for r in got}
    assert set(pairs) == {(d, i) for d in (100, 101, 102, None) for i in (1, 6)} | {(200 + k, 2) for k in range(60)}
    assert pairs[101, 1] == pairs[102, 6] == 1 and 0.7 < pairs[100, 1] < 1
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_items(spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string"), none).count() == 0


def test_copies_with_an_edit_every_five_words(spark):
    """The texts are made up for the test."""
    item = [f"word{k}" for k in range(15)]
    edited = [w if k % 5 != 4 or k == 14 else "other" for k, w in enumerate(item)]
    around = [f"filler{k}" for k in range(30)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    alone = [(1, " ".join(around + edited + around)), (2, " ".join(around))]
    for docs, expected in [(alone, {1: 11 / 15}), ([*alone, (3, " ".join(item))], {1: 11 / 15, 3: 1.0})]:
        got = find_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
        assert {r.doc_id: r.score for r in got} == expected


def test_against_aligning_everything(spark):
    """Made-up items and copies with edits after every two or three words, or anywhere."""
    rng = random.Random(6)
    words = [f"w{k}" for k in range(60)] + ["of", "the"] * 15
    items = [[rng.choice(words) for _ in range(rng.choice([3, 4, 8, 20, 40]))] for _ in range(40)] + [["a", "b"] * 9, ["one"], ["two", "words"]]
    docs = []
    for k in range(300):
        copy, every, edited = rng.choice(items), rng.choice([2, 3, 4, 7]), []
        for n, w in enumerate(copy):
            edit = rng.choice(["keep", "add", "drop", "change"]) if n % every == every - 1 else "keep"
            edited += {"keep": [w], "add": [w, "new"], "drop": [], "change": ["other"]}[edit]
        around = [rng.choice(words) for _ in range(30)]
        docs.append(around[: rng.randrange(30)] + edited + around[rng.randrange(30) :])
    expected = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            if len(item) > 2 and (score := plain_align(item, doc)) >= len(item) / 2:
                expected[d, i] = score / len(item)
    table = lambda rows, id: spark.createDataFrame([(k, " ".join(r)) for k, r in enumerate(rows)], f"{id} long, text string")
    got = find_items(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in got} == expected
    long = [k for k, item in enumerate(items) if len(item) == 40]
    assert sum(i in long and score < 0.6 for (_, i), score in expected.items()) > 5
