"""Groups spelling variants: words one edit apart, the rare one under the frequent one.

A single edit leaves one half of a word as it is. So words meet in groups that share their first
half, or their last half and then read backwards. A group's words are sorted, and the edit matrix
is filled row by row along them. A row holds only the three cells around the diagonal, belongs to a
prefix, and is computed once for all neighbouring words that share the prefix, which the lengths of
their common prefixes tell. Once all three cells exceed one edit, the whole range of words with
that prefix is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 6
BUCKET_ROWS = 30_000
CROWDED = 20_000
AT_ONCE = 1 << 19


def letter_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, word) for every run of at least `shortest` letters, A to Z in lower case. A null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{shortest},}})"), F.lit(1))).alias("word"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return runs.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", capitals, capitals.lower())).otherwise(F.col("word")))


def _halves(words: DataFrame, shortest: int) -> DataFrame:
    """One row for each group that a word takes part in: (size, backwards, half, word, n).

    `size` is the length of the shorter word of a pair, so a word also meets those one longer and one shorter.
    """
    sizes = words.select("word", "n", F.explode(F.expr(f"filter(array(length(word), length(word) - 1), x -> x >= {shortest})")).alias("size"))
    sides = sizes.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    return sides.withColumn("half", F.expr("if(backwards, right(word, size - size div 2), left(word, size div 2))"))


def _dealt(halves: DataFrame, buckets: int, crowded: int) -> DataFrame:
    """The rows with their bucket. A crowded group is split into blocks, and every two blocks meet in a cell."""
    key = ["size", "backwards", "half"]
    many = halves.groupBy(*key).count().where(F.col("count") > crowded).select(*key, F.ceil(F.col("count") / crowded).cast("int").alias("blocks"))
    # a group in this table has over `crowded` rows, so the table is a small part of the words
    placed = halves.join(F.broadcast(many), key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.expr("cast(pmod(xxhash64(word), blocks) as int)")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    cells = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return cells.select("size", "backwards", "low", "high", "block", "word", "n", F.expr(f"cast(pmod(xxhash64(size, backwards, half, low, high), {buckets}) as int)").alias("bucket"))


def common_prefixes(codes: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many code points each word shares with the one before it."""
    shared = np.zeros(len(start), np.int64)
    at, depth = np.arange(1, len(start)), 0
    while len(at):
        at = at[(length[at] > depth) & (length[at - 1] > depth)]
        at = at[codes[start[at] + depth] == codes[start[at - 1] + depth]]
        depth += 1
        shared[at] = depth
    return shared


def one_edit_apart(codes: np.ndarray, start: np.ndarray, length: np.ndarray, shared: np.ndarray, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (a, b), a before b, of sorted words in one group that differ by one edit.

    The words of a group share their first `known` code points; a group begins where `shared` is smaller.
    """
    n = len(start)
    beyond = np.where(shared >= known, shared - known, -1)
    beyond[:1] = -1
    group = np.flatnonzero(beyond < 0)
    until = np.repeat(np.append(group[1:], n), np.diff(np.append(group, n)))
    rows = np.searchsorted(np.flatnonzero(beyond <= 1), until) - np.searchsorted(np.flatnonzero(beyond <= 1), np.arange(n))
    part = np.cumsum(rows) // AT_ONCE
    for a, b in zip(*(lambda cut: (cut[:-1], cut[1:]))([0, *(np.flatnonzero(np.diff(part)) + 1), n]), strict=True):
        word = np.flatnonzero(np.arange(a + 1, b + 1) < until[a:b]) + a
        low, high = word + 1, until[word]
        left, middle, right = np.ones(len(word), np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
        step = 0
        while len(word):
            # the ranges that share one more code point; each pair is found from its earlier word
            cut = np.append(np.flatnonzero(beyond <= step), n)
            first = np.searchsorted(cut, np.maximum(low, word + 1), "right") - 1
            times = np.searchsorted(cut, high) - first
            child = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            word, left, middle, right = (np.repeat(x, times) for x in (word, left, middle, right))
            low, high = cut[child], cut[child + 1]
            depth = known[word] + step
            ended = length[low] == depth
            edits = np.choose(length[word] - depth + 1, (left, middle, right), mode="clip")
            found = ended & (edits == 1) & (low > word) & (np.abs(length[word] - depth) <= 1)
            yield word[found], low[found]
            word, low, high, depth, left, middle, right = (x[~ended] for x in (word, low, high, depth, left, middle, right))
            letter = codes[start[low] + depth]
            differs = [(letter != np.where(depth + k < length[word], codes[np.minimum(start[word] + depth + k, len(codes) - 1)], -1)).astype(np.int8) for k in (-1, 0, 1)]
            left = np.minimum(left + differs[0], middle + 1)
            middle = np.minimum(np.minimum(middle + differs[1], right + 1), left + 1)
            right = np.minimum(right + differs[2], middle + 1)
            near = (np.minimum(np.minimum(left, middle), right) <= 1) & (high - 1 > word)
            word, low, high, left, middle, right = (x[near] for x in (word, low, high, left, middle, right))
            step += 1


def _near_words(table: pa.Table) -> pa.Table:
    """Per word of a bucket that has near ones there: how many, and the most frequent (ties: the smallest)."""
    turned = [w[::-1] if back else w for w, back in zip(table.column("word").to_pylist(), table.column("backwards").to_pylist(), strict=True)]
    keys = ["backwards", "size", "low", "high"]
    table = table.append_column("turned", pa.array(turned, pa.string())).sort_by([(k, "ascending") for k in [*keys, "turned"]])
    turned = table.column("turned").to_pylist()
    codes = np.frombuffer("".join(turned).encode("utf-32-le"), np.uint32).astype(np.int64)
    length = np.array([len(w) for w in turned], np.int64)
    start = np.cumsum(length) - length
    column = {k: table.column(k).to_numpy().astype(np.int64) for k in [*keys, "block", "n"]}
    known = np.where(column["backwards"] == 1, column["size"] - column["size"] // 2, column["size"] // 2)
    shared = common_prefixes(codes, start, length)
    for k in keys:
        shared[1:][column[k][1:] != column[k][:-1]] = -1
    pairs = list(one_edit_apart(codes, start, length, shared, known))
    a, b = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.int64)]) for k in (0, 1))
    keep = (column["low"][a] == column["high"][a]) | (column["block"][a] != column["block"][b])
    # words that also share the first half have met there already
    half = column["size"] // 2
    begins = np.array([hash(w[::-1][:h]) if back else 0 for w, h, back in zip(turned, half.tolist(), column["backwards"].tolist(), strict=True)], np.int64)
    keep &= (column["backwards"][a] == 0) | (begins[a] != begins[b])
    keep &= np.minimum(length[a], length[b]) == column["size"][a]
    a, b = np.concatenate([a[keep], b[keep]]), np.concatenate([b[keep], a[keep]])
    words = table.column("word").combine_chunks()
    rank = np.empty(len(length), np.int64)
    rank[pc.array_sort_indices(words).to_numpy()] = np.arange(len(length))
    order = np.lexsort((rank[b], -column["n"][b], a))
    a, b = a[order], b[order]
    own, first, near = np.unique(a, return_index=True, return_counts=True)
    return pa.table({"word": words.take(pa.array(own)), "near": pa.array(near), "best_n": pa.array(column["n"][b[first]]), "best": words.take(pa.array(b[first]))})


def spelling_variants(words: DataFrame, fewest: int = 5, shortest: int = SHORTEST, times: int = 5, crowded: int = CROWDED) -> DataFrame:
    """Per distinct word: word, n, n_near, form, form_n and root.

    `words` has one row with the column `word` for every occurrence. Words of at least `shortest` code
    points that occur `fewest` times or more take part. n_near counts the words one inserted, deleted
    or replaced code point away. The most frequent of them (ties: the smallest) is the word's form if it
    is at least `times` as frequent; root is the end of the chain of forms, or the word itself. Null
    words are left out; an empty table gives an empty result.
    """
    counted = materialize(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest))
    halves = _halves(counted, shortest)
    near = _dealt(halves, 1 + 4 * counted.count() // BUCKET_ROWS, crowded).groupBy("bucket").applyInArrow(_near_words, "word string, near long, best_n long, best string")
    best = near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct(-F.col("best_n"), "best")).alias("best"))
    found = counted.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.col1")).alias("form_n"), F.col("best.best").alias("form"))
    fits = F.col("form_n") >= times * F.col("n")
    found = materialize(found.withColumns({"form": F.when(fits, F.col("form")), "form_n": F.when(fits, F.col("form_n"))}))
    return found.join(chain_ends(found.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").withColumn("root", F.coalesce("root", "word"))


def chain_ends(links: DataFrame) -> DataFrame:
    """(word, root) with root moved to the end of its chain; each pass doubles how far it reaches."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return links
