"""Every stage of the corpus pipeline on a made-up corpus with planted cases."""

import random

import corpus_pipeline


def test_stages_take_out_what_they_should_and_no_more(spark, tmp_path):
    rng = random.Random(12)
    words = ["".join(rng.choices("aeioulnrst", k=6)) for _ in range(3000)]
    line = lambda n: " ".join(rng.choices(words, k=n)) + "."
    texts = {k: "\n".join(line(30) for _ in range(4)) for k in range(600)}
    toxic = set(range(0, 600, 6))
    for k in toxic:
        texts[k] += f"\nYou are a vile wretch and {line(5)}"
    notice = line(60)
    noticed = [k for k in range(1, 600, 50) if k not in toxic]
    for k in noticed:
        texts[k] += "\n" + notice
    copies = {k + 1000: k for k in range(2, 600, 60)}
    texts |= {copy: texts[k] for copy, k in copies.items()}
    leaks = {k: line(40) for k in range(3, 600, 60)}
    for k, item in leaks.items():
        texts[k] += "\n" + item
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(k, t, "en", "ab"[k % 2], len(t)) for k, t in texts.items()], columns)
    folder = str(tmp_path)
    spark.createDataFrame([(k, 1, int(k in toxic)) for k in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(leaks.items()), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{len(kept)}")
        docs = spark.read.parquet(f"{folder}/{len(kept)}")
        kept.append({r.doc_id: r.text for r in docs.collect()})
        assert len(kept) == len(corpus_pipeline.STAGES) or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean, lines, single, fresh, mixed = kept
    copied_toxic = {c for c, k in copies.items() if k in toxic}
    assert set(clean) == set(texts) - toxic - copied_toxic
    assert set(lines) == set(clean) and [k for k in noticed if notice in lines[k]] == noticed[:1]
    untouched = set(clean) - set(noticed) - set(copies)
    assert all(lines[k] == texts[k] for k in untouched)
    # The lines of copies are gone already, so at most one empty text is left of them.
    assert set(range(600)) - toxic <= set(single) and len(set(single) & set(copies)) <= 1
    assert set(single) - set(fresh) == {k for k in leaks if k in clean}
    assert set(mixed) <= set(fresh) and len(mixed) > 0.5 * len(fresh)
