import random

from tillroll.llm.templates import drop_recurring_lines

LONG = "Posted in the {} section of our local paper by the staff on duty"


def kept_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    return [r.text for r in drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_recurring_lines(spark):
    rows = [
        (1, "All rights reserved.\nfirst text of its own\nAll rights reserved.", "x"),
        (2, "second text, quite different\nAll rights reserved.\n\nOk", None),
        (3, LONG.format("sports") + "\nOrder 17 was shipped", "y"),
        (4, "Ok\n" + LONG.format("culture") + "\nOrder 2048 was shipped", "y"),
        (5, LONG.format("sports").replace("staff", "crew") + "\nOrder 2 was shipped\nOrder 3 was shipped", "y"),
        (6, None, "y"),
        (7, "", "y"),
        (None, "All rights reserved.", "y"),
        (8, "All rights reserved.", "y"),
        (8, "All rights reserved.", "y"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, template string")
    got = sorted((r.doc_id or 0, r.text, r.dropped_lines) for r in drop_recurring_lines(docs).collect() if r.text is not None)
    assert got == [
        (0, "All rights reserved.", 0),
        (1, rows[0][1], 0),
        (2, "second text, quite different\n\nOk", 1),
        (3, rows[2][1], 0),
        (4, "Ok", 2),
        (5, "", 3),
        (7, "", 0),
        (8, "", 1),
        (8, "", 1),
    ]
    assert drop_recurring_lines(docs).count() == len(rows)
    assert drop_recurring_lines(docs.limit(0)).columns == [*docs.columns, "dropped_lines"]


def test_text_of_its_own_stays(spark):
    """Short sentences that differ in their facts, and rows of numbers."""
    texts = ["He was 28 in 1971", "He was 31 in 1944", "He was 7 in 1990", "99 15 3", "12 40 7", "5 5 5", "It was built in 1971 by John", "It was built in 1944 by John"]
    assert kept_texts(spark, texts) == texts


def test_chained_templates_keep_what_only_they_hold(spark):
    """B is like A and like C, but A and C are not alike; whatever goes has a kept line like it."""
    a = [f"a{k}" for k in range(27)]
    b = [w if k < 21 else "until" + w for k, w in enumerate(a)]
    c = [w if k not in range(4, 10) else "other" + w for k, w in enumerate(b)]
    assert_each_dropped_line_has_a_likeness([" ".join(x) for x in (a, b, c)], kept_texts(spark, [" ".join(x) for x in (a, b, c)]))


def assert_each_dropped_line_has_a_likeness(texts, kept):
    """At least two thirds of a dropped line stand at the same places of a line that stays elsewhere."""
    alike = lambda x, y: len(x) == len(y) and sum(p == q for p, q in zip(x, y)) >= 2 / 3 * len(x)
    lines = [[line.split(" ") for line in t.split("\n")] for t in kept]
    for k, (before, after) in enumerate(zip(texts, kept)):
        for line in set(before.split("\n")) - set(after.split("\n")):
            assert any(alike(line.split(" "), other) for j, doc in enumerate(lines) if j != k for other in doc), line


def test_planted_templates_with_two_fields(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(3000)]
    texts, planted = [[" ".join(rng.choices(words, k=rng.randint(3, 40))) for _ in range(4)] for _ in range(300)], []
    for t in range(60):
        base = rng.choices(words, k=rng.randint(9, 40))
        fields = rng.sample(range(3, len(base)), 2)
        for k, doc in enumerate(rng.sample(range(300), rng.randint(3, 9))):
            line = " ".join(rng.choice(words) if p in fields else w for p, w in enumerate(base))
            texts[doc].append(line)
            planted.append((t, doc, line))
    kept = kept_texts(spark, ["\n".join(t) for t in texts])
    stay = {(t, doc) for t, doc, line in planted if line in kept[doc].split("\n")}
    assert len({t for t, _ in stay}) == 60  # each template keeps a line
    assert (len(planted) - len(stay)) / (len(planted) - 60) >= 0.9
    own = {line for t in texts for line in t} - {line for *_, line in planted}
    assert own <= {line for t in kept for line in t.split("\n")}
    assert_each_dropped_line_has_a_likeness(["\n".join(t) for t in texts], kept)


def test_very_long_text(spark):
    text = "\n".join(f"line number {'abcdefghij'[k % 10]}{k // 10 * 'x'}" for k in range(300))
    docs = spark.createDataFrame([(1, text), (2, "Intro\n" + text + "\nEnd of it all")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()} == {1: text, 2: "Intro\nEnd of it all"}
