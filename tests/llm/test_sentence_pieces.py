import random

import pytest
from sentencepiece import SentencePieceProcessor

from panelcast.llm import sentence_pieces

PARTS = ["the", "tion", "ing", " ", "  ", "    ", "\n", "é", "ñ", "漢", "\U0001f600", "eaux", "a", "b", ".", ",", "12", "▁", "keit", "zzz", "ththth"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of frequent word parts, runs of blanks and rare characters."""
    rng = random.Random(8)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 200))) for _ in range(150)]


def test_equals_the_library_and_decodes(spark, texts):
    path = sentence_pieces.model_path()
    library = SentencePieceProcessor(model_file=path)
    rows = [*enumerate(texts), (3, texts[3]), (None, "one two"), (900, ""), (901, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    want = sorted(((i, None if t is None else library.encode(t)) for i, t in rows), key=str)
    for giant, chunk in ((10**6, 8192), (120, 70)):
        got = sentence_pieces.encode(docs, path, giant, chunk)
        assert sorted(map(tuple, got.collect()), key=str) == want
    back = sentence_pieces.decode(got, path).select("doc_id", "text").collect()
    assert sorted(map(tuple, back), key=str) == sorted(((i, t and t.replace("▁", " ")) for i, t in rows), key=str)
    assert sentence_pieces.encode(docs.limit(0), path).count() == 0
