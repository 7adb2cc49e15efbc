"""Scores whole grids of boosted trees and forests at once, instead of one fit after another.

Rows are packed into blocks of binned features. Trees of many candidates grow together, level by
level: a block sums count and target by candidate, node, feature and bin, the sums of all blocks
are added, and every candidate picks its best splits from them. A fold that fits one block grows
all its levels in one task. A larger one takes a Spark job for each level, in which only sums move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize

BINS = 32
BLOCK_ROWS = 20_000
CELLS = 1 << 20  # sums, or bins of rows, that a task holds at once
SAMPLE_ROWS = 10_000  # rows from which bin limits are learned
TOGETHER = 15  # candidates that one task grows
KEEP_EVERY = 10  # rounds after which predictions are written, so that later jobs need not repeat them
BLOCKS = "fold int, block int, rows int, value binary, held_out binary, place binary, bins binary"


@dataclass
class Rules:
    """Growth limits of each candidate, one array entry each."""

    depth: np.ndarray
    least_rows: np.ndarray
    least_gain: np.ndarray
    row_share: np.ndarray
    feature_share: np.ndarray


@dataclass
class Trees:
    """One tree for each candidate; the children of node i are 2i + 1 and 2i + 2, a leaf has feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @staticmethod
    def empty(candidates: int, depth: int) -> Trees:
        shape = (candidates, 2 ** (depth + 1) - 1)
        return Trees(np.full(shape, -1, np.int32), np.zeros(shape, np.int32), np.zeros(shape))

    def reach(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """The node in which each row ends after at most `depth` splits, by candidate."""
        own, row = np.arange(len(self.feature))[:, None], np.arange(len(bins))[None]
        node = np.zeros((len(own), len(bins)), np.int64)
        for _ in range(depth):
            feature = self.feature[own, node]
            right = bins[row, feature] > self.cut[own, node]
            node = np.where(feature >= 0, 2 * node + 1 + right, node)
        return node

    def predict(self, bins: np.ndarray, depth: int) -> np.ndarray:
        return self.value[np.arange(len(self.feature))[:, None], self.reach(bins, depth)]


def uniform(place: np.ndarray, seed: int) -> np.ndarray:
    """A number from 0 to 1 for each row, the same wherever the row lies."""
    h = (place.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return (h ^ (h >> np.uint64(32))).astype(np.float64) / 2.0**64


def level_sums(trees: Trees, level: int, bins: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Iterator[np.ndarray]:
    """Weight and weighted target by candidate, node of the level, feature and bin, for a few features at a time."""
    (candidates, _), width, nodes = trees.feature.shape, bins.shape[1], 2**level
    node = trees.reach(bins, level) - (nodes - 1)
    own, row = np.nonzero((node >= 0) & (weight > 0))
    place, weight = own * nodes + node[own, row], weight[own, row]
    values = weight, weight * target[own, row]
    together = max(1, CELLS // max(len(row), candidates * nodes * BINS))
    for first in range(0, width, together):
        some = bins[:, first : first + together]
        count = some.shape[1]
        cell = ((place[:, None] * count + np.arange(count)) * BINS + some[row]).reshape(-1)
        sums = [np.bincount(cell, np.repeat(x, count), candidates * nodes * count * BINS) for x in values]
        yield np.stack(sums, -1).reshape(candidates, nodes, count, BINS, 2)


def choose_splits(trees: Trees, level: int, parts: Iterable[np.ndarray], width: int, rules: Rules, seed: int) -> None:
    """Set the values of a level's nodes, and the splits of those that gain enough in variance. parts: the sums of all features, in order."""
    nodes, first = 2**level, 0
    drawn = np.argsort(np.argsort(uniform(np.arange(width), seed))) < np.ceil(rules.feature_share * width)[:, None]
    least = rules.least_rows[:, None, None, None]
    best, top = np.zeros((len(trees.feature), nodes), np.int64), np.full((len(trees.feature), nodes), -1.0)
    some = lambda x: np.maximum(x, 1e-300)
    for sums in parts:
        if not first:
            n, total = np.moveaxis(sums[:, :, 0].sum(2), -1, 0)
            trees.value[:, nodes - 1 : 2 * nodes - 1] = total / some(n)
        left = np.cumsum(sums, 3)[:, :, :, :-1]
        n_left, total_left = left[..., 0], left[..., 1]
        n_right, total_right = n[:, :, None, None] - n_left, total[:, :, None, None] - total_left
        gain = (total_left**2 / some(n_left) + total_right**2 / some(n_right) - (total**2 / some(n))[:, :, None, None]) / some(n)[:, :, None, None]
        features = slice(first, first + sums.shape[2])
        allowed = (n_left >= least) & (n_right >= least) & drawn[:, None, features, None] & (rules.depth > level)[:, None, None, None]
        gain = np.where(allowed, gain, -1.0).reshape(*top.shape, -1)
        at = gain.argmax(2)
        found = np.take_along_axis(gain, at[:, :, None], 2)[:, :, 0]
        best = np.where(found > top, first * (BINS - 1) + at, best)
        top = np.maximum(found, top)
        first = features.stop
    split = (top > 1e-12) & (top >= rules.least_gain[:, None])
    trees.feature[:, nodes - 1 : 2 * nodes - 1] = np.where(split, best // (BINS - 1), -1)
    trees.cut[:, nodes - 1 : 2 * nodes - 1] = best % (BINS - 1)


def rows_of(lists: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of numbers as one row each."""
    return pa.compute.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)


def bin_limits(rows: DataFrame, column: str) -> list[np.ndarray]:
    """Up to 31 limits for each feature, midway between neighbouring values, with about equal numbers of rows between them.

    They are learned from at most SAMPLE_ROWS rows, drawn by a hash of the values.
    """
    drawn = rows.select(column).orderBy(F.xxhash64(column), column).limit(SAMPLE_ROWS).toArrow().column(0)
    x = rows_of(drawn)
    limits = []
    for values in x.T:
        distinct, times = np.unique(values, return_counts=True)
        middle, below = (distinct[1:] + distinct[:-1]) / 2, np.cumsum(times)[:-1]
        if len(middle) >= BINS:
            wanted = len(values) * np.arange(1, BINS) / BINS
            middle = middle[np.unique(np.abs(below[None] - wanted[:, None]).argmin(1))]
        limits.append(middle)
    return limits


def packed_folds(folds: list[tuple[int, DataFrame, DataFrame]], column: str = "x_sel", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of binned rows of all folds. A fold is (number, train rows, test rows) with position, value and features."""
    parts, limits = [], {}
    for number, train, test in folds:
        limits[number] = bin_limits(train, column)
        both = train.select("position", "value", column, F.lit(False).alias("held_out")).union(test.select("position", "value", column, F.lit(True)))
        blocks = max(1, -(-both.count() // block_rows))
        parts.append(both.select(F.lit(number).alias("fold"), F.expr(f"cast(pmod(xxhash64(position), {blocks}) as int)").alias("block"), "position", "value", F.col(column).alias("x"), "held_out"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        number = table.column("fold")[0].as_py()
        x = rows_of(table.column("x"))
        # without features there is one constant column, on which nothing can be split
        columns = [np.searchsorted(limit, v) for limit, v in zip(limits[number], x.T, strict=True)] or [np.zeros(table.num_rows)]
        binary = lambda values, kind: pa.array([np.ascontiguousarray(values, kind).tobytes()], pa.binary())
        column_of = lambda name: table.column(name).to_numpy()
        return pa.table(
            {
                "fold": pa.array([number], pa.int32()), "block": pa.array([table.column("block")[0].as_py()], pa.int32()), "rows": pa.array([table.num_rows], pa.int32()),
                "value": binary(column_of("value"), np.float64), "held_out": binary(column_of("held_out"), bool), "place": binary(column_of("position"), np.int64),
                "bins": binary(np.stack(columns, 1), np.uint8),
            }
        )

    return materialize(reduce(DataFrame.union, parts).groupBy("fold", "block").applyInArrow(pack, BLOCKS))


class Block:
    """The rows of one packed block."""

    def __init__(self, row: dict):
        self.value = np.frombuffer(row["value"], np.float64)
        self.held_out = np.frombuffer(row["held_out"], bool)
        self.place = np.frombuffer(row["place"], np.int64)
        self.bins = np.frombuffer(row["bins"], np.uint8).reshape(row["rows"], -1)

    def squared_errors(self, predicted: np.ndarray) -> list[list[float]]:
        """Per candidate: squared error and number of the train rows, then of the test rows."""
        error = (predicted - self.value) ** 2
        return [[float(e[~self.held_out].sum()), float((~self.held_out).sum()), float(e[self.held_out].sum()), float(self.held_out.sum())] for e in error]


class Boosting:
    """Squared-error boosting of several candidates on one fold.

    As in MLlib, the first tree fits the values and counts in full; later ones fit the loss's negative
    gradient, twice the residual, and count by the step size. Each round draws rows and features
    for every candidate by hashes, so the draws are the same in every block and on every run.
    """

    def __init__(self, candidates: list[dict], seed: int):
        get = lambda name: np.array([c[name] for c in candidates], np.float64)
        self.rules = Rules(get("max_depth"), get("min_child_weight"), get("gamma"), get("subsample"), get("colsample_bytree"))
        self.step, self.depth, self.seed = get("step_size")[:, None], int(self.rules.depth.max()), seed

    def sums(self, block: Block, predicted: np.ndarray, trees: Trees, level: int, round_: int) -> Iterator[np.ndarray]:
        drawn = (uniform(block.place, self.seed + round_) < self.rules.row_share[:, None]) & ~block.held_out
        return level_sums(trees, level, block.bins, (2.0 if round_ else 1.0) * (block.value - predicted), drawn.astype(np.float64))

    def choose(self, trees: Trees, level: int, parts: Iterable[np.ndarray], width: int, round_: int) -> None:
        choose_splits(trees, level, parts, width, self.rules, self.seed + round_)

    def add(self, block: Block, predicted: np.ndarray, trees: Trees, round_: int) -> np.ndarray:
        return predicted + (self.step if round_ else 1.0) * trees.predict(block.bins, self.depth)

    def fit_one_block(self, block: Block, rounds: int) -> np.ndarray:
        predicted = np.zeros((len(self.step), len(block.value)))
        for round_ in range(rounds):
            trees = Trees.empty(len(self.step), self.depth)
            for level in range(self.depth + 1):
                self.choose(trees, level, self.sums(block, predicted, trees, level, round_), block.bins.shape[1], round_)
            predicted = self.add(block, predicted, trees, round_)
        return predicted


ERRORS = "fold int, part int, errors array<array<double>>"


def boosted_errors(blocks: DataFrame, candidates: list[dict], rounds: int, seed: int = 42) -> dict[tuple[int, int], tuple[float, float]]:
    """(train, test) mean squared error of every candidate in every fold, by (fold, number of the candidate)."""
    groups = [candidates[k : k + TOGETHER] for k in range(0, len(candidates), TOGETHER)]
    models = [Boosting(group, seed) for group in groups]
    per_fold = blocks.groupBy("fold").count().collect()
    tasks = min(1000, len(groups) * sum(r["count"] for r in per_fold))
    units = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(len(groups) - 1)))).repartition(tasks, "fold", "part", "block")
    if all(r["count"] == 1 for r in per_fold):

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (r for batch in batches for r in batch.to_pylist()):
                block = Block(row)
                yield _errors(row, block.squared_errors(models[row["part"]].fit_one_block(block, rounds)))

        found = units.mapInArrow(fit, ERRORS)
    else:
        found = _fit_many_blocks(units, models, [r["fold"] for r in per_fold], rounds)
    return _mean_errors(found, TOGETHER)


def _errors(row: dict, errors: list[list[float]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row["fold"]], pa.int32()), pa.array([row["part"]], pa.int32()), pa.array([errors], pa.list_(pa.list_(pa.float64())))], ["fold", "part", "errors"])


def _mean_errors(found: DataFrame, together: int) -> dict[tuple[int, int], tuple[float, float]]:
    each = found.select("fold", "part", F.posexplode("errors").alias("at", "e")).groupBy("fold", "part", "at")
    rows = each.agg(*(F.sum(F.col("e")[k]).alias(f"e{k}") for k in range(4))).collect()
    return {(r.fold, r.part * together + r["at"]): (r.e0 / max(r.e1, 1), r.e2 / max(r.e3, 1)) for r in rows}


def _fit_many_blocks(units: DataFrame, models: list[Boosting], folds: list[int], rounds: int) -> DataFrame:
    """Boosting on rows in many blocks: one job for each level adds up the blocks' sums and returns the splits."""
    schema = f"{BLOCKS}, part int, predicted binary"
    units = units.withColumn("predicted", F.lit(None).cast("binary"))
    grown: dict[tuple[int, int], list[tuple[int, Trees]]] = {(fold, part): [] for fold in folds for part in range(len(models))}

    def current(row: dict, done: dict) -> tuple[Boosting, Block, np.ndarray]:
        model, block = models[row["part"]], Block(row)
        shape = (len(model.step), len(block.value))
        predicted = np.frombuffer(row["predicted"], np.float64).reshape(shape) if row["predicted"] else np.zeros(shape)
        for round_, trees in done[row["fold"], row["part"]]:
            predicted = model.add(block, predicted, trees, round_)
        return model, block, predicted

    def splits(level: int, round_: int, growing: dict) -> None:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (r for batch in batches for r in batch.to_pylist()):
                model, block, predicted = current(row, grown)
                if level > model.depth:
                    continue
                sums = np.concatenate(list(model.sums(block, predicted, growing[row["fold"], row["part"]], level, round_)), 2)
                yield pa.RecordBatch.from_arrays([pa.array([row["fold"]], pa.int32()), pa.array([row["part"]], pa.int32()), pa.array([sums.tobytes()], pa.binary())], ["fold", "part", "sums"])

        def choose(table: pa.Table) -> pa.Table:
            key = table.column("fold")[0].as_py(), table.column("part")[0].as_py()
            model, trees = models[key[1]], growing[key]
            sums = sum(np.frombuffer(x.as_py(), np.float64) for x in table.column("sums"))
            sums = sums.reshape(len(model.step), 2**level, -1, BINS, 2)
            together, width = max(1, CELLS // (len(model.step) * 2**level * BINS)), sums.shape[2]
            model.choose(trees, level, (sums[:, :, k : k + together] for k in range(0, width, together)), width, round_)
            parts = {name: pa.array([getattr(trees, name).tobytes()], pa.binary()) for name in ("feature", "cut", "value")}
            return pa.table({"fold": pa.array([key[0]], pa.int32()), "part": pa.array([key[1]], pa.int32()), **parts})

        chosen = units.mapInArrow(add_up, "fold int, part int, sums binary").groupBy("fold", "part").applyInArrow(choose, "fold int, part int, feature binary, cut binary, value binary")
        for r in chosen.collect():
            shape = growing[r.fold, r.part].feature.shape
            read = lambda x, kind: np.frombuffer(x, kind).reshape(shape).copy()
            growing[r.fold, r.part] = Trees(read(r.feature, np.int32), read(r.cut, np.int32), read(r.value, np.float64))

    for round_ in range(rounds):
        growing = {key: Trees.empty(len(models[key[1]].step), models[key[1]].depth) for key in grown}
        for level in range(max(m.depth for m in models) + 1):
            splits(level, round_, growing)
        for key, trees in growing.items():
            grown[key].append((round_, trees))
        if (round_ + 1) % KEEP_EVERY == 0 and round_ + 1 < rounds:

            def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    kept = [current(row, grown)[2].tobytes() for row in batch.to_pylist()]
                    yield batch.set_column(batch.num_columns - 1, "predicted", pa.array(kept, pa.binary()))

            units = materialize(units.select(*(c.split()[0] for c in schema.split(", "))).mapInArrow(keep, schema))
            grown = {key: [] for key in grown}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            _, block, predicted = current(row, grown)
            yield _errors(row, block.squared_errors(predicted))

    return units.mapInArrow(judge, ERRORS)


def forest_errors(blocks: DataFrame, trees: int, depth: int, seed: int = 42) -> dict[tuple[int, int, int], tuple[float, float]]:
    """(train, test) mean squared error by (fold, number of trees, depth) of every forest within the given size.

    A forest of 10 trees is the beginning of one with 100, and a tree of depth 5 the top of one of
    depth 10. So each fold grows one forest, and all smaller ones are read off it. Every tree sees the
    rows a Poisson(1) number of times. Each fold must fit one block.
    """
    if blocks.groupBy("fold").count().where("count > 1").count():
        raise ValueError("a fold has more rows than one block holds")
    rules = Rules(np.array([depth]), np.array([1.0]), np.array([0.0]), np.ones(1), np.ones(1))
    times = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = Block(row)
            total, errors = np.zeros((depth + 1, len(block.value))), []
            for k in range(trees):
                weight = np.searchsorted(times, uniform(block.place, seed + k)) * ~block.held_out
                tree = Trees.empty(1, depth)
                for level in range(depth + 1):
                    choose_splits(tree, level, level_sums(tree, level, block.bins, block.value[None], weight[None].astype(np.float64)), block.bins.shape[1], rules, seed)
                total += np.concatenate([tree.predict(block.bins, d) for d in range(depth + 1)])
                errors += block.squared_errors(total / (k + 1))
            yield _errors({**row, "part": 0}, errors)

    found = _mean_errors(blocks.repartition(max(1, blocks.count()), "fold").mapInArrow(grow, ERRORS), 1)
    return {(fold, at // (depth + 1) + 1, at % (depth + 1)): errors for (fold, at), errors in found.items()}
