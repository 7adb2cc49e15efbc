import random
from collections import Counter

from panelcast.llm import source_mixing


def targets_by_hand(sizes, weights, most=3):
    """Shares by weight; whatever is above `most` times a source's size is shared again."""
    target, total, free = {}, sum(sizes.values()), set(sizes)
    while free:
        left = total - sum(target.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if share[s] > most * sizes[s]}
        target |= {s: most * sizes[s] for s in full} if full else share
        free = free - full if full else set()
    return target


def test_sources_come_near_their_targets(spark):
    """Made-up sources: one with most rows, one too small for its weight, a null one and one without words."""
    rng = random.Random(3)
    counts = {"a": 40, "b": 3000, "c": 300, None: 200, "blank": 5, "z": 150}
    rows = [(s, " \n" if s == "blank" else "w\t" * rng.randrange(1, 60)) for s, n in counts.items() for _ in range(n)]
    rows += [("c", None), ("c", ""), ("c", "long " * 3_000)]
    docs = spark.createDataFrame([(i, t, s, -1) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string, size int")
    mixture = source_mixing.mixed(docs, (5, 2, 1))
    got = mixture.collect()
    size = {i: len((t or "").split()) for i, (_, t) in enumerate(rows)}
    assert {r.doc_id: r.size for r in got} == size
    sizes = Counter()
    for i, (s, _) in enumerate(rows):
        sizes[s] += size[i]
    order = sorted((s for s in counts if s), key=str) + [None]
    want = targets_by_hand(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)})
    assert want["a"] == 3 * sizes["a"]
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and 0 <= r.copies <= 3
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
        taken[r.source] += r.size * r.copies
    assert {s: (taken[s], want[s]) for s in want if abs(taken[s] - want[s]) > max(2, 0.01 * want[s])} == {}
    assert sorted(map(tuple, mixture.collect()), key=str) == sorted(map(tuple, got), key=str)


def test_given_weights_equal_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c", "x")] * 4 + [(2, "d e f", "y")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("x", 1.0), ("y", 1.0)], "source string, weight double")
    got = source_mixing.mixed(docs, weights).groupBy("source").agg({"copies": "max", "target": "max"}).collect()
    assert {tuple(r) for r in got} == {("x", 0, 7.5), ("y", 2, 7.5)}
    assert source_mixing.mixed(docs.limit(0), (5, 2, 1)).count() == 0
