import hashlib
import random
import re

import pytest

from panelcast.llm import substring_dedup


def brute_force(rows, window):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        out.append((doc_id, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages, with copies, odd white space, nulls and one long repetition."""
    rng = random.Random(3)
    passages = [[rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(45)] for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(6)):
            p = rng.choice(passages)
            a = rng.randrange(30)
            words += p[a : a + rng.randrange(5, 45)] + [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(20))]
        rows.append((i * 7, rng.choice([" ", "\n", "\t ", "  "]).join(words)))
    return [*rows, rows[5], rows[9], (None, "x " * 70), (2000, None), (2001, ""), (2002, " \n"), (2003, "ab " * 3000)]


@pytest.mark.parametrize("chunk_bytes", [2_000, 1 << 22])
def test_matches_brute_force(spark, rows, chunk_bytes):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = substring_dedup.remove_repeats(docs, chunk_bytes=chunk_bytes).drop("kept_text")
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, 20)


def test_keeps_other_columns_and_takes_an_empty_table(spark, rows):
    docs = spark.createDataFrame([(1, "a b", 5, "x"), (2, None, None, None)], "doc_id long, text string, n_words int, chunk string")
    out = substring_dedup.without_repeated_passages(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, "a b", 5, "x"), (2, "", None, None)]
    assert substring_dedup.without_repeated_passages(docs.limit(0)).count() == 0


def test_keeps_white_space_of_what_stays(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    texts = [f"Title\n\n\tindented  line\r\n{passage}\n", f"é one\n{passage}\n\n  two\t{passage}", "\n \n", f" {passage}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(map(tuple, substring_dedup.without_repeated_passages(docs).collect()))
    assert [got[i] for i in range(4)] == [texts[0], "é one\n\n\n  two\t", "\n \n", " "]
