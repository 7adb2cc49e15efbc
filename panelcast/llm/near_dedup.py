"""Groups of nearly equal documents, by BagMinHash signatures of their word runs.

A document is the bag of its five-word runs, each with the number of times it occurs. For every
run, Poisson processes over the weight axis, cut at powers of two, scatter points over the
signature; points beyond the run's weight do not count. Each place of the signature keeps its
earliest point, so two signatures agree in a place with the probability of the bags' weighted
Jaccard similarity. Documents that agree in a band of places are compared by their actual bags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from panelcast.llm.components import connected_components
from panelcast.llm.memory import give_back, lean_batches
from panelcast.llm.spans import Words, mix, slices
from panelcast.session import bounded_broadcast, materialize

RUN = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 4
SLOTS = 1 << 20
FEW_NODES = 1_000_000  # about 30 MB as a broadcast table
SLICE = 1 << 18  # bytes of text signed at once; their arrays take about 35 times as much


def bags(texts: pa.ChunkedArray | pa.Array, run: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(row, run hash, times) of each distinct run of words by row and hash, and the number of rows.

    A text of fewer than `run` words is one run; a text without words has none.
    """
    words = Words(texts)
    at, h = words.windows(run)
    row = words.row[at]
    short = np.flatnonzero((words.per_row > 0) & (words.per_row < run))
    if len(short):
        joined = np.zeros(len(short), np.uint64)
        for k in range(run - 1):
            has = words.per_row[short] > k
            joined[has] = mix(joined[has] + words.hash[words.first[short[has]] + k])
        row, h = np.concatenate([row, short]), np.concatenate([h, joined])
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (h[1:] != h[:-1]))) if len(row) else row
    return row[new], h[new], np.diff(np.append(new, len(row))), len(words.per_row)


def signatures(row: np.ndarray, run: np.ndarray, times: np.ndarray, rows: int, size: int) -> np.ndarray:
    """A BagMinHash signature of `size` places for each row; infinity where a row has no runs."""
    level = np.ceil(np.log2(times)).astype(np.int64)
    which = np.repeat(np.arange(len(row)), level + 1)
    level = np.arange(len(which)) - np.repeat(np.cumsum(level + 1) - level - 1, level + 1)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.where(level > 0, low, 1.0)
    row, weight = row[which], times[which]
    seed = mix(run[which] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    time = np.zeros(len(which))
    earliest = np.full((rows, size), np.inf)
    step = 0
    while len(row):
        step += 1
        draw = mix(seed + np.uint64(step * 0xA24BAED4963EE407 % (1 << 64)))
        more = mix(draw ^ np.uint64(0x9FB21C651E98DF25))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / rate
        place = (more % np.uint64(size)).astype(np.int64)
        counts = low + rate * ((more >> np.uint64(32)).astype(np.float64) / 2.0**32) < weight
        np.minimum.at(earliest.reshape(-1), (row * size + place)[counts], time[counts])
        going = time < earliest.max(1)[row]
        row, seed, time, low, rate, weight = (x[going] for x in (row, seed, time, low, rate, weight))
    return earliest


def _sign(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its node (a hash of the whole bag), the keys of its bands, and the bag as sorted 32-bit hashes."""
    for whole in tables:
        for batch in slices(whole, 1, SLICE):
            row, run, times, n = bags(batch.column(1))
            node = np.zeros(n, np.uint64)
            np.add.at(node, row, mix(run ^ mix(times.astype(np.uint64))))
            filled = np.bincount(row, minlength=n) > 0
            parts = signatures(row, run, times, n, BANDS * ROWS).view(np.uint64).reshape(n, BANDS, ROWS)
            key = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
            for k in range(ROWS):
                key = mix(key * np.uint64(31) + parts[:, :, k])
            cut = np.append(0, np.cumsum(np.where(filled, BANDS, 0))).astype(np.int32)
            short = np.repeat((run >> np.uint64(32)).astype(np.uint32), times)
            ends = np.append(0, np.cumsum(np.bincount(row, times, n).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(mix(node).view(np.int64), mask=~filled),
                    pa.ListArray.from_arrays(cut, key[filled].reshape(-1).view(np.int64)),
                    pa.array([short[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                ],
                ["doc_id", "node", "bands", "bag"],
            )


@F.arrow_udf(DoubleType())
def bag_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two sorted bags of 32-bit hashes: common over all."""
    out = []
    for a, b in zip(left, right, strict=True):
        x, y = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
        both = np.sort(np.concatenate([_numbered(x), _numbered(y)]))
        common = int((both[1:] == both[:-1]).sum())
        out.append(common / max(1, len(x) + len(y) - common))
    give_back()
    return pa.array(out, pa.float64())


def _numbered(bag: np.ndarray) -> np.ndarray:
    """Makes the k-th copy of a hash differ from the others, so that a bag becomes a set."""
    at = np.arange(len(bag))
    first = np.maximum.accumulate(np.where(np.append(True, bag[1:] != bag[:-1])[: len(bag)], at, 0))
    return bag.astype(np.uint64) << np.uint64(32) | (at - first).astype(np.uint64)


def _count_runs(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(SLOTS, np.int64)
    for batch in tables:
        for bag in batch.column(0):
            np.add.at(seen, _slot(_numbered(np.frombuffer(bag.as_py(), np.uint32))), 1)
    slot = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(seen[slot])], ["slot", "times"])


def _slot(runs: np.ndarray) -> np.ndarray:
    return (mix(runs) % np.uint64(SLOTS)).astype(np.int64)


def rare_runs(held: DataFrame, similarity: float) -> DataFrame:
    """The rarest runs of each bag, so many that two bags that are similar enough share one.

    Of two bags with `similarity`, each has at most 1 - `similarity` of its runs outside the other.
    With all runs in one order, rarest first, both beginnings must therefore meet; `place` is where
    a run stands in that order. Rarity is counted in SLOTS counters, whatever the number of texts:
    runs that share a counter only seem more frequent. p0 to p3 hold a bit for each of 256 classes
    of runs: whether the bag has an odd number of them.
    """
    counted = held.select("bag").mapInArrow(lean_batches(_count_runs), "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(SLOTS, np.int32)
    times[counted.column("slot").to_numpy()] = np.minimum(counted.column("times").to_numpy(), (1 << 31) - 1)

    def rarest(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables:
            for at, bag in enumerate(batch.column(1)):
                runs = _numbered(np.frombuffer(bag.as_py(), np.uint32))
                often, n = times[_slot(runs)], len(runs)
                first = np.lexsort((runs, often))[: n - int(np.ceil(similarity * n - 1e-9)) + 1]
                place = np.flatnonzero(often[first] > 1)
                first = first[place]
                odd = np.packbits(np.bincount((mix(runs) >> np.uint64(56)).astype(np.int64), minlength=256) & 1).view(np.int64)
                same = batch.slice(at, 1).take(pa.array(np.zeros(len(first), np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs[first].view(np.int64)), *(same.column(k) for k in (0, 2, 3)), pa.array(np.full(len(first), n)), pa.array(place), *(pa.array(np.full(len(first), p)) for p in odd)],
                    ["run", "node", "group", "members", "size", "place", "p0", "p1", "p2", "p3"],
                )

    return held.select("node", "bag", "group", "members").mapInArrow(lean_batches(rarest), "run long, node long, group long, members long, size long, place long, p0 long, p1 long, p2 long, p3 long")


def _left_over(open_: DataFrame, roots: DataFrame, held: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts in different groups that may still be similar, for bands with more than one group.

    Two texts are paired if they share one of their rarest runs and can still be similar by what
    follows that run in both, and by the classes of runs in which they differ: each such class
    takes a run that only one of them has. For each run, only texts outside its largest group look
    for partners.
    """
    groups = roots.join(roots.groupBy("root").agg(F.count(F.lit(1)).alias("members")), "root").select("node", F.col("root").alias("group"), "members")
    placed = open_.where("size > 2").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    mixed = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    nodes = placed.join(mixed, "band", "left_semi").select("node", "group", F.coalesce("members", F.lit(1).cast("long")).alias("members")).distinct()
    rare = materialize(rare_runs(materialize(held.join(nodes, "node")), similarity))
    largest = rare.groupBy("run").agg(F.max_by("group", F.struct("members", "group")).alias("largest"))
    outside = rare.join(largest, "run").where("group != largest")
    common, apart = similarity / (1 + similarity), (1 - similarity) / (1 + similarity)
    differ = " + ".join(f"bit_count(x.p{k} ^ y.p{k})" for k in range(4))
    may_match = F.expr(f"""x.run = y.run and x.group != y.group
        and least(x.size - x.place, y.size - y.place) >= {common} * (x.size + y.size) - 1e-6
        and {differ} <= {apart} * (x.size + y.size) + 1e-6""")
    return outside.alias("x").join(rare.alias("y"), may_match).select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: doc_id, class_id (the smallest id of its group) and class_size.

    Documents are in one group if a chain of pairs joins them, each at least `similarity` alike.
    Texts with equal bags count as one text from the start. In each band, the texts that agree are
    compared with one of them, which settles most groups at a cost that grows with their size.
    Texts that are still in different groups are then compared wherever their rarest runs allow
    the similarity, so no link is lost among them.

    A text without words resembles nothing and is a group of its own, as is a null text. Repeated rows are
    copies of each other. An empty table gives an empty result.
    """
    own = docs.select(F.col("doc_id").cast("long"), "text")
    signed = materialize(own.mapInArrow(lean_batches(_sign), "doc_id long, node long, bands array<long>, bag binary"))
    nodes = signed.where("node is not null").groupBy("node").agg(F.any_value("bands").alias("bands"))
    members = nodes.select("node", F.explode("bands").alias("band"))
    # the least node once the band's bits are mixed in, so that every band picks another
    pick = F.min(F.col("node").bitwiseXOR(F.col("band"))).alias("least")
    first = members.groupBy("band").agg(pick, F.count(F.lit(1)).alias("size")).where("size > 1")
    open_ = materialize(members.join(first, "band").select("band", "node", F.col("least").bitwiseXOR(F.col("band")).alias("pivot"), "size"))

    # few texts share a band, so their nodes mostly fit a broadcast and the other bags stay where they are
    shared = bounded_broadcast(materialize(open_.select("node").distinct()), FEW_NODES)
    held = materialize(signed.select("node", "bag").join(shared, "node", "left_semi").groupBy("node").agg(F.any_value("bag").alias("bag")))

    def alike(pairs: DataFrame) -> DataFrame:
        left = pairs.distinct().join(held.withColumnRenamed("bag", "x").withColumnRenamed("node", "a"), "a")
        both = left.join(held.withColumnRenamed("bag", "y").withColumnRenamed("node", "b"), "b")
        return materialize(both.where(bag_similarity("x", "y") >= similarity).select("a", "b"))

    links = alike(open_.where("node != pivot").select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")))
    links = links.union(alike(_left_over(open_, materialize(connected_components(links)), held, similarity)))
    roots = connected_components(links)
    grouped = signed.select("doc_id", "node").join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root"))
    classes = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return grouped.join(classes, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def near_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, with the same columns, that have the smallest id of their group; of equal rows, one."""
    first = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id").distinct().alias("first")
    return docs.alias("all").join(first, F.col("all.doc_id").eqNullSafe(F.col("first.doc_id")), "left_semi").dropDuplicates(["doc_id", "text"])
