import os
import random

import pytest
from tokenizers import Tokenizer

from panelcast.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [" ", "  ", "\n", "\t", " \n ", "don't", "'s", "naïve", "été", "12,345", "<|endoftext|>", "<|endo", "--", "a", "word", "漢字", " ", "\x1c", "\x85", "...", "x" * 90]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd white space, special strings and very long words."""
    rng = random.Random(1)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(300))) for _ in range(200)]


def test_splicing_equals_encoding_the_whole(tokenizer, texts):
    for text in texts:
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        for size, overlap in ((40, 5), (64, 30), (500, 20)):
            assert token_counts.count_in_chunks(tokenizer, text, size, overlap) == whole if text else True


def test_counts_every_row(spark, tokenizer, texts):
    rows = [*enumerate(texts), (3, texts[3]), (500, None), (501, ""), (None, "one two"), (502, " ".join(texts))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(docs, FILE, limit=300, huge=2000, overlap=50)
    want = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False)), n > 300) for i, t in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(docs.limit(0), FILE).count() == 0
