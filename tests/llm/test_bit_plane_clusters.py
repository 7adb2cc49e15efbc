import hashlib
import math
import random

import numpy as np
import pytest

from panelcast.llm import bit_plane_clusters as bp


def by_hand(rows, clusters, rounds):
    """Plain loops over whole numbers."""
    usable = lambda v: v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if usable(v)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda row: digest(f"1:{row[0]}"))[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    assign = lambda: [min((far(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        own = assign()
        for k in range(len(centroids)):
            if mine := [v for (_, v), (_, of) in zip(kept, own, strict=True) if of == k]:
                centroids[k] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    own = assign()
    inertia = [sum(d for d, of in own if of == k) for k in range(len(centroids))]
    return [(i, k, d, inertia[k], sum(inertia), digest(",".join(map(str, centroids[k])))) for (i, _), (d, k) in zip(kept, own, strict=True)]


def test_clusters_match_plain_loops(spark):
    """Made-up vectors: ties, repeats, wrong lengths, nulls, infinities and an extra column."""
    rng = random.Random(2)
    middle = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in middle[i % 5]]) for i in range(300)]
    rows += [rows[7], rows[7], (900, [0.0] * 64), (901, [0.0] * 64), (902, [-3.0] + [2.5] * 63)]
    odd = [(903, None), (904, []), (905, [1.0] * 63), (906, [None] + [1.0] * 63), (907, [math.nan] * 64), (908, [math.inf] + [0.0] * 63)]
    table = spark.createDataFrame([(i, v, i) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster long")
    got = bp.clustered(table, clusters=7)
    assert sorted(map(tuple, got.collect())) == sorted(by_hand(rows + odd, 7, 3))
    few = bp.clustered(table.where("vec_id in (3, 4, 903)"))
    assert sorted(map(tuple, few.collect())) == sorted(by_hand(rows[3:5], 16, 3))
    assert bp.clustered(table.where("vec_id > 902")).count() == 0


def test_planes_give_exact_dot_products():
    values = np.random.default_rng(1).integers(-(1 << 20), 1 << 20, (50, 64))
    planes = bp.planes_of(values, 21)
    assert (bp.values_of(planes) == values).all()
    assert (bp.dot_products(planes[:, None], planes[None]) == values @ values.T).all()


def test_components_beyond_exact_arithmetic_are_an_error(spark):
    table = spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="too large"):
        bp.clustered(table)
