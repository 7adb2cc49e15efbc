import random
from collections import Counter

from panelcast.llm import near_dedup


def test_groups_of_near_copies(spark):
    """Made-up texts: copies with one changed word, repeated rows, short, blank and null texts."""
    rng = random.Random(6)
    rows, want = [], {}
    for base in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(120)]
        for k in range(5):
            own = list(words)
            own[-1 - k] = "new"
            rows.append((10 * base + k, " ".join(own if k else words), "x"))
            want[10 * base + k] = 10 * base
    rows += [(500, "one two", "x"), (501, "one two", "x"), (502, "one three", "x"), (503, None, "x"), (504, " ", "x"), (505, None, "x"), rows[7]]
    want |= {500: 500, 501: 500, 502: 502, 503: 503, 504: 504, 505: 505}
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got} == want


def test_large_group_matches_brute_force(spark):
    """Made-up copies of one text with few to many changed words: chains, strays and repeated words."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(60)}" for _ in range(110)]
    texts = []
    for _ in range(250):
        own = list(base)
        for _ in range(rng.randrange(9)):
            own[rng.randrange(len(own))] = f"new{rng.randrange(300)}"
        texts.append(own)
    bags = [Counter(tuple(t[i : i + 5]) for i in range(len(t) - 4)) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total() and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert 5 < len(set(root)) < 200
    assert got == dict(enumerate(root))


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_with_any_further_columns(spark):
    """Made-up copies, with columns named like those that the grouping uses."""
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text, "a", 5), (2, text, "b", 6), (3, "else", "c", 7), (3, "else", "c", 7)], "doc_id long, text string, first string, class_id int")
    kept = near_dedup.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["first"] for r in kept.collect()) == ["a", "c"]
