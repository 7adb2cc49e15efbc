import random
from collections import Counter

import pytest

from panelcast.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(occurrences, fewest, shortest, times):
    n = {w: c for w, c in Counter(occurrences).items() if w and len(w) >= shortest and c >= fewest}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= times * n[w] else None for w in n}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, n[w], len(near[w]), form[w], form[w] and n[form[w]], root(w)) for w in n}


@pytest.mark.parametrize("crowded", [spelling.CROWDED, 7])
def test_variants_match_all_pairs(spark, crowded):
    """Made-up words from few letters, so that many lie one edit apart, with chains, ties and long words."""
    rng = random.Random(6)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(5, 10))) for _ in range(500)]
    words += ["banana", "banaana", "bananas", "ananas", "x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499, "\U0001f600" * 6, "\U0001f600" * 5 + "a"]
    occurrences = [w for w in words for _ in range(rng.choice([1, 2, 3, 20, 150]))] + [None, ""]
    table = spark.createDataFrame([(w, 0) for w in occurrences], "word string, n int")
    got = spelling.spelling_variants(table, fewest=2, crowded=crowded)
    rows = got.select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) == len(set(rows))
    assert set(map(tuple, rows)) == by_hand(occurrences, 2, 6, 5)


def test_an_empty_table_has_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    """Made-up texts: digits and other scripts end a run, and only A to Z change case."""
    docs = spark.createDataFrame([(1, "Éclairs ÉCLAIRS9short abcdefΩghijkl"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.letter_runs(docs).collect()) == sorted(["Éclairs", "Éclairs", "abcdef", "ghijkl"])
