import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelcast.llm import language_model


@pytest.fixture(scope="module")
def rows():
    """Made-up sentences in which each word mostly decides the next."""
    rng = random.Random(4)
    follow = {w: rng.sample("ab cd ef gh ij kl mn op".split(), 2) for w in "ab cd ef gh ij kl mn op".split()}
    rows = []
    for i in range(400):
        word, words = "ab", []
        for _ in range(rng.randrange(5, 60)):
            word = rng.choice(follow[word])
            words.append(word.upper() if rng.random() < 0.1 else word)
        rows.append((i, " ".join([*words, f"rare{i}"])))
    return [*rows, (1, None), (1000, None), (1001, ""), (1003, "  \t"), (None, "ab cd")]


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("chunk_bytes", [1_500, 1 << 22])
def test_unigram_score_and_held_out_gain(spark, rows, chunk_bytes):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    got = language_model.score_texts(docs, F.col("doc_id") % 5 == 1, chunk_bytes=chunk_bytes).collect()
    count = Counter(w for i, t in rows if i is None or i % 5 != 1 for w in tokens(t))
    total = sum(count.values())
    below = total + 0.5 * (len(count) + 1)
    want = [(i, i is not None and i % 5 == 1, len(w := tokens(t)), sum(count[x] > 0 for x in w), total, sum(math.log10((count[x] + 0.5) / below) for x in w)) for i, t in rows]
    key = lambda r: (str(r[0]), r[2])
    for a, b in zip(sorted(got, key=key), sorted(want, key=key), strict=True):
        assert tuple(a)[:5] == b[:5]
        assert a.base_score == pytest.approx(b[5], abs=1e-6)
    held = [r for r in got if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_probabilities_sum_to_one(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    own, tokens_, _ = language_model.summary(language_model.count_words(docs, 3))
    table = language_model.log_probabilities(language_model.train(docs, own, tokens_, 3))
    assert abs(math.fsum(math.e ** x for x in table[5]) - 1) < 1e-9


def test_takes_an_empty_table(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").limit(0)
    assert language_model.score_texts(docs, F.lit(False)).count() == 0


def test_the_words_before_decide_and_not_only_their_endings(spark):
    """Made-up texts: which of two frequent words follows depends on a word that shares its ending with all others."""
    rng = random.Random(5)
    follow = {f"w{k}x{k * k}ing": rng.choice(["left", "right"]) for k in range(300)}
    near = {(a, b): rng.choice(["up", "down"]) for a in ("red", "blue") for b in follow}
    texts = []
    for _ in range(1500):
        words = []
        for b in rng.sample(sorted(follow), 12):
            a = rng.choice(["red", "blue"])
            words += [a, b, follow[b], near[a, b]]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned, alone = (language_model.score_texts(docs, F.col("doc_id") % 5 == 1, chunk_bytes=200_000, word_updates=k).where("held_out").agg(F.sum("score")).first()[0] for k in (6, 0))
    # each of the 12 left-or-right choices in a text costs log10(2) to a model that knows only endings
    assert learned - alone > 0.8 * 300 * 12 * math.log10(2)
