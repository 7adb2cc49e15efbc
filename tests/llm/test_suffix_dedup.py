import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from panelcast.llm import run_index, suffix_dedup
from panelcast.llm.spans import Spans, span_hashes


def brute_force(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(t[a : a + length] for _, t in texts for a in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for a in range(len(t) - length + 1):
            if times[t[a : a + length]] > 1:
                gone[a : a + length] = True
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = sum(1 for a in range(len(t)) if gone[a] and (a == 0 or not gone[a - 1]))
        out.append((i, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_matching_statistics():
    rng = random.Random(2)
    for _ in range(40):
        parts = [bytes(rng.choice(b"\0ab") for _ in range(rng.randrange(1, 30))) * rng.randrange(1, 3) for _ in range(rng.randrange(1, 8))]
        suffixes = [p[a:] for p in parts for a in range(len(p))]

        def common(x, y):
            return next((k for k, (a, b) in enumerate(zip(x, y, strict=False)) if a != b), min(len(x), len(y)))

        want = [max((common(x, y) for j, y in enumerate(suffixes) if i != j), default=0) for i, x in enumerate(suffixes)]
        got = run_index.longest_elsewhere(np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts]))
        assert got.tolist() == want


@pytest.mark.parametrize("chunk_bytes", [3_000, 1 << 21])
def test_matches_brute_force(spark, chunk_bytes):
    """Made-up texts with shared passages, copies, periodic text and accented letters."""
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdeé ") for _ in range(600)) for _ in range(8)]
    rows = []
    for i in range(120):
        text = ""
        for _ in range(rng.randrange(4)):
            a = rng.randrange(300)
            text += rng.choice(passages)[a : a + rng.randrange(150, 300)] + "".join(rng.choice("xyz") for _ in range(rng.randrange(60)))
        rows.append((i, text))
    rows += [rows[3], (None, "ab" * 300), (500, None), (501, ""), (502, "q" * 500), (503, "k" * 200), (504, "m" * 201)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = suffix_dedup.remove_repeated_strings(docs, chunk_bytes=chunk_bytes).drop("kept")
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, 200)
    assert suffix_dedup.remove_repeated_strings(docs.limit(0)).count() == 0


def test_hashes_of_all_grams_are_those_of_single_spans():
    values = np.frombuffer(random.Random(6).randbytes(3000), np.uint8)
    spans, at = Spans(values), np.arange(2981)
    assert np.array_equal(spans.every(20), spans.between(at, at + 20))
    assert np.array_equal(spans.every(20), span_hashes(np.append(values[:1], values), at + 1, at + 21))
    assert not len(Spans(values[:5]).every(20))
