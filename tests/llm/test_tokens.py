import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import tokens

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
#: Made up to hold what could go wrong at a cut: contractions, marks, control strings, odd spaces.
ODD = "We're here - it's <|endoftext|> 3 4  5\tÉté café café ́x _a b_   z 東京 大阪 don 't I 'll İ ß\r\n <|startoftext|>x "


def whole(path, text):
    if path.endswith(".json"):
        return len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    return len(SentencePieceProcessor(model_file=path).encode(text))


@pytest.mark.parametrize("name", FILES)
def test_parts_add_up_to_the_whole_text(spark, data_dir, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    longest = [r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").orderBy("n_chars", ascending=False).limit(5).collect()]
    texts = [None, "", " ", "x" * 3000, ODD * 40, *longest]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, t string").repartition(3)
    got = docs.select("id", tokens.n_tokens("t", path, part=40).alias("n")).collect()
    assert dict(map(tuple, got)) == {k: whole(path, t) if t else 0 for k, t in enumerate(texts)}


def test_parts_and_batches():
    assert list(tokens.parts("ab cd ef", 3, True)) == ["ab cd", " ef"]
    assert list(tokens.parts("ab cd ef", 3, False)) == ["ab cd", "ef"]
    assert list(tokens.parts("abcdef", 2, True)) == ["abcdef"]
    batches = list(tokens.balanced(["aaaa", "bb cc dd", "é"], 2, 5, True))
    assert [b for _, b in batches] == [["aaaa", "bb"], [" cc", " dd"], ["é"]] and [o for o, _ in batches] == [[0, 1], [1, 1], [2]]


def test_rows_and_limits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    docs = spark.createDataFrame([(1, "one two é", 7), (1, "one two é", 7), (2, None, 8)], "doc_id long, text string, n_tokens int")
    rows = sorted(map(tuple, tokens.count_tokens(docs, path, 2).collect()))
    assert rows == [(1, 10, 3, True), (1, 10, 3, True), (2, 0, 0, False)]
    assert tokens.count_tokens(docs.limit(0), path, 2).count() == 0
    with pytest.raises(ValueError):
        tokens.encoder(".txt", b"")
