"""Scores texts with a hashed maximum-entropy model learned from the collection itself.

The probability of a token is factored: first its class, then the token within its class by its
count. Frequent words are classes of their own; the others are classed by their ending. The class
depends on the words before it, by features of two kinds:

* n-grams and skip pairs of words: the last word, the last two, and the last word with the one
  three back. They have weights of their own for every word sequence of the collection. All of them
  hold the last word, so each bucket of last words learns its part of the weights by itself.
* classes of the last two words, for sequences that were never seen. These features reduce the
  collection to one table of class counts; every gradient update is one distributed pass over it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import chunks
from panelcast.llm.memory import lean_groups
from panelcast.llm.spans import Words, mix, slices
from panelcast.session import materialize

ENDINGS = 32
OWN = 31
CLASSES = ENDINGS + OWN
START = CLASSES
SIDE = CLASSES + 1
FEATURES = 2048
END = np.uint64(0xC2B2AE3D27D4EB40)
_ENDING = np.uint64(ENDINGS - 1)
LEVELS = 6  # yes-or-no decisions that lead to one of the classes
PRIOR = 2.0  # pull of a word weight towards zero, in observations
TOGETHER = 1 << 16  # occurrences of last words whose weights are learned together
HISTORY = np.dtype([("word", "<u8"), ("times", "<u4"), ("one", "u1")])


class Tokens:
    """Token hashes of a column of texts, each text closed by END. The low bits of a hash give the word's ending."""

    def __init__(self, texts: pa.ChunkedArray | pa.Array):
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        hashes, per_row = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in slices(pa.record_batch([texts], ["text"]), 0, 1 << 18):
            words = Words(part.column(0), lower=True)
            last = words.data[words.end - 1].astype(np.uint64)
            second = np.where(words.end - words.start > 1, words.data[words.end - 2], 0).astype(np.uint64)
            ending = (last * np.uint64(37) + second * np.uint64(101)) >> np.uint64(2)
            found = np.full(len(words.start) + part.num_rows, END, np.uint64)
            found[np.arange(len(words.start)) + words.row] = words.hash & ~_ENDING | ending & _ENDING
            hashes.append(found)
            per_row.append(words.per_row + 1)
        self.per_row, self.hash = np.concatenate(per_row), np.concatenate(hashes)
        self.first = np.concatenate([[0], np.cumsum(self.per_row)])

    def contexts(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each token, and the number of the context before it. own: sorted hashes of words with a class of their own."""
        kind = class_of(self.hash, own)
        padded = np.concatenate([[START, START], kind])
        one, two = padded[1:-1].copy(), padded[:-2].copy()
        first = self.first[:-1]
        one[first] = two[first] = START
        second = first[self.per_row > 1] + 1
        two[second] = START
        return kind, two * SIDE + one


def class_of(hashes: np.ndarray, own: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
    return np.where(own[at] == hashes, ENDINGS + at, (hashes & _ENDING).astype(np.int64))


def count_words(docs: DataFrame, n: int) -> DataFrame:
    """(bucket, hashes, counts): how often each token occurs, packed by bucket of its hash."""

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for whole in tables:
            for batch in slices(whole, 0):
                new, more = np.unique(Tokens(batch.column(0)).hash, return_counts=True)
                known, which = np.unique(np.concatenate([known, new]), return_inverse=True)
                times = np.bincount(which, np.concatenate([times, more])).astype(np.int64)
        yield from chunks.packed(0, known, n, known, times).to_batches()

    def add(key: tuple, table: pa.Table) -> pa.Table:
        hashes, which = np.unique(chunks.unpacked(table, "keys", np.uint64)[0], return_inverse=True)
        counts = np.bincount(which, chunks.unpacked(table, "more", np.int64)[0]).astype(np.int64)
        return chunks.answer_rows([0], [key[0].as_py()], pa.array([hashes.tobytes()], pa.binary()), pa.array([counts.tobytes()], pa.binary()))

    return docs.select("text").mapInArrow(count, chunks.ANSWER).groupBy("bucket").applyInArrow(add, chunks.ANSWER)


def summary(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words with a class of their own (END among them, sorted), tokens and distinct tokens by class."""

    def shorten(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for hashes, times in zip(table.column(0).to_pylist(), table.column(1).to_pylist(), strict=True):
                h, c = np.frombuffer(hashes, np.uint64), np.frombuffer(times, np.int64)
                ending = (h & _ENDING).astype(np.int64)
                top = np.lexsort((h, -c))[:OWN]
                yield pa.RecordBatch.from_pydict(
                    {"h": [h[top].view(np.int64)], "c": [c[top]], "end": [int(c[h == END].sum())], "tokens": [np.bincount(ending, c, ENDINGS).astype(np.int64)], "words": [np.bincount(ending, minlength=ENDINGS)]}
                )

    parts = counts.select("keys", "more").mapInArrow(shorten, "h array<long>, c array<long>, end long, tokens array<long>, words array<long>")
    sums = parts.agg(F.sum("end"), *(F.sum(F.col(c)[k]) for c in ("tokens", "words") for k in range(ENDINGS))).first()
    totals = np.array([x or 0 for x in sums[1:]], np.int64).reshape(2, ENDINGS)
    pairs = parts.select(F.explode(F.arrays_zip("h", "c")).alias("x")).select("x.*").where(F.col("h") != int(END.view(np.int64)))
    top = pairs.orderBy(F.desc("c"), "h").limit(OWN - 1).collect()
    times = {int(END): sums[0] or 0} | {r.h % (1 << 64): r.c for r in top}
    for k in range(OWN - len(times)):  # a tiny vocabulary leaves classes that no word has
        times[(1 << 64) - 1 - k] = 0
    own = np.array(sorted(times), np.uint64)
    tokens, words = (np.concatenate([t, np.zeros(OWN, np.int64)]) for t in totals)
    for k, h in enumerate(own):
        c, ending = times[int(h)], int(h & _ENDING)
        tokens[ending] -= c
        words[ending] -= c > 0
        tokens[ENDINGS + k], words[ENDINGS + k] = c, c > 0
    return own, tokens, words


def features() -> np.ndarray:
    """The hashed features of every context: last class, class before it, and both."""
    two, one = np.divmod(np.arange(SIDE * SIDE), SIDE)
    return np.stack([(k * 7919 + a * 104729 + b * 1299709) % FEATURES for k, a, b in ((1, one, 0 * one), (2, two, 0 * one), (3, one, two))])


def log_probabilities(weights: np.ndarray) -> np.ndarray:
    """The natural logarithm of each class's probability, by context."""
    logits = weights[FEATURES] + sum(weights[f] for f in features())
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def train(docs: DataFrame, own: np.ndarray, tokens: np.ndarray, updates: int) -> np.ndarray:
    """Weights by feature (the last row is the bias) and class, after distributed gradient updates over all documents."""

    def tally(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(SIDE * SIDE * CLASSES, np.int64)
        for whole in tables:
            for batch in slices(whole, 0):
                kind, context = Tokens(batch.column(0)).contexts(own)
                times += np.bincount(context * CLASSES + kind, minlength=len(times))
        cells = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(cells // CLASSES), pa.array(cells % CLASSES), pa.array(times[cells])], ["context", "class", "times"])

    seen = docs.select("text").mapInArrow(tally, "context long, class long, times long").groupBy("context", "class").agg(F.sum("times").alias("times"))
    seen = materialize(seen.repartition(4, "context"))
    weights = np.zeros((FEATURES + 1, CLASSES))
    weights[FEATURES] = np.log((tokens + 0.5) / (tokens + 0.5).sum())
    for _ in range(updates):

        def gradient(tables: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            observed = np.zeros((SIDE * SIDE, CLASSES))
            for t in tables:
                observed[t.column(0).to_numpy(), t.column(1).to_numpy()] += t.column(2).to_numpy()
            expected = observed.sum(1, keepdims=True) * np.exp(log_probabilities(weights))
            sums = np.zeros((2, FEATURES + 1, CLASSES))
            for k, table in enumerate((observed, expected)):
                for f in features():
                    np.add.at(sums[k], f, table)
                sums[k, FEATURES] = table.sum(0)
            yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tobytes()], pa.binary())})

        parts = seen.mapInArrow(gradient, "sums binary").collect()  # of the size of the model, from four partitions
        observed, expected = sum((np.frombuffer(p.sums).reshape(2, FEATURES + 1, CLASSES) for p in parts), np.zeros((2, FEATURES + 1, CLASSES)))
        # four features add up in each context, so each takes a quarter of the step
        weights = weights + np.clip((observed - expected) / (expected + 1.0), -2, 2) / 4
    return weights


class Histories:
    """The tokens of a chunk by the word before each, in the order of the buckets that learn from them.

    Before a text stands the END of another, so each token is the last word of exactly one history.
    The histories of a very frequent last word are dealt out by the two words before it; each
    part has weights of its own. frequent: hashes of those words, sorted, and their counts.
    """

    def __init__(self, t: Tokens, own: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], n: int):
        padded = np.concatenate([[END] * 3, t.hash])
        last, two, three = padded[2:-1].copy(), padded[1:-2].copy(), padded[:-3].copy()
        first = t.first[:-1]
        two[first] = three[first] = END
        three[first[t.per_row > 1] + 1] = END
        self.kind, self.context = t.contexts(own)
        self.two, self.three = two, three
        hashes, counts = frequent
        self.split, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(hashes):
            at = np.minimum(np.searchsorted(hashes, last), len(hashes) - 1)
            self.split = np.flatnonzero(hashes[at] == last)
            self.count = counts[at[self.split]]
            part = mix(two[self.split] + three[self.split] * np.uint64(5)) % (self.count // TOGETHER + 1).astype(np.uint64)
            last[self.split] = mix(last[self.split] + part)
        words, which, times = np.unique(last, return_inverse=True, return_counts=True)
        bucket = chunks.bucket_of(words, n)
        by = np.argsort(bucket, kind="stable")
        rank = np.empty(len(by), np.int64)
        rank[by] = np.arange(len(by))
        self.order = np.argsort(rank[which], kind="stable")
        self.times = times[by]
        begin = np.cumsum(self.times) - self.times
        self.words = np.empty(len(by), HISTORY)
        self.words["word"], self.words["times"], self.words["one"] = words[by], self.times, self.context[self.order[begin]] % SIDE
        self.buckets, cut = np.unique(bucket[by], return_index=True)
        self.cut = np.append(cut, len(by))

    def packed(self, chunk: int, learn: np.ndarray) -> pa.Table:
        """One row per bucket: its last words, and 32 bits per token: class, whether to learn from it, and the words further back."""
        two = self.context // SIDE | (self.two >> np.uint64(20) & np.uint64(127)).astype(np.int64) << 6
        three = (self.three >> np.uint64(20) & np.uint64(4095)).astype(np.int64)
        tokens = (self.kind | learn.astype(np.int64) << 6 | two << 7 | three << 20).astype(np.uint32)[self.order]
        ends = np.append(0, np.cumsum(self.times))[self.cut]
        return chunks.answer_rows(np.full(len(self.buckets), chunk), self.buckets, chunks.cut_up(self.words, self.cut), chunks.cut_up(tokens, ends))

    def returned(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """For each token, how often it was learned from, and the log10 probability of its class."""
        answers = answers.sort_by("bucket")
        count, score = np.empty(len(self.order), np.int64), np.empty(len(self.order))
        count[self.order] = np.repeat(chunks.unpacked(answers, "keys", np.uint32)[0], self.times)
        count[self.split] = self.count
        score[self.order] = chunks.unpacked(answers, "more", np.float16)[0]
        return np.roll(count, -1), score


def decisions(by_class: np.ndarray) -> list[np.ndarray]:
    """For each level of decisions, the log odds of the upper half of the classes left, by context and decision."""
    p = np.pad(np.exp(by_class), ((0, 0), (0, 2**LEVELS - CLASSES))) + 1e-12
    halves = [p.reshape(len(p), 2**level, 2, -1).sum(3) for level in range(LEVELS)]
    return [np.log(h[:, :, 1] / h[:, :, 0]) for h in halves]


def fit_words(word: np.ndarray, context: np.ndarray, token: np.ndarray, times: np.ndarray, odds: list[np.ndarray], updates: int) -> np.ndarray:
    """Learn the weights of all word features of some last words; returns each token's log probability of its class.

    Every decision is a logistic regression with three weights per token, found by their hash in a
    table that grows with the number of tokens. An update bounds the curvature from above, so it never
    lowers the likelihood (less the pull of the prior).
    """
    kind, learned = (token & 63).astype(np.int64), times * (token >> 6 & 1)
    two, three = (token >> 7 & 8191).astype(np.uint64), (token >> 20).astype(np.uint64)
    features = np.concatenate([word, mix(word + two + np.uint64(1)), mix(word + three + np.uint64(1 << 13))])
    bits = int(4 * len(word)).bit_length()
    learn = np.flatnonzero(learned)
    learned = learned[learn].astype(np.float64)
    total = np.zeros(len(word))
    for level in range(LEVELS):
        node = kind >> (LEVELS - level)
        upper = kind >> (LEVELS - 1 - level) & 1
        slots = ((features + np.tile(node.astype(np.uint64), 3)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64).reshape(3, -1)
        used = np.zeros(1 << bits, bool)
        used[slots[:, learn]] = True
        # weights that are learned stand first and close together; all others stay 0
        place = np.where(used, np.cumsum(used), 0)
        slots = place[slots]
        last, pair, skip = (s[learn] for s in slots)
        count = int(used.sum()) + 1
        sums = lambda x: np.bincount(last, x, count) + np.bincount(pair, x, count) + np.bincount(skip, x, count)
        weights, step = np.zeros(count), 1 / (0.75 * sums(learned) + PRIOR)
        start = odds[level][context, node]
        first, right = start[learn], upper[learn]
        for _ in range(updates):
            missing = learned * (right - 1 / (1 + np.exp(-first - weights[last] - weights[pair] - weights[skip])))
            weights += step * (sums(missing) - PRIOR * weights)
        total -= np.logaddexp(0, (1 - 2 * upper) * (start + weights[slots].sum(0)))
    return total


def learn_words(table: pa.Table, odds: list[np.ndarray], updates: int) -> pa.Table:
    """Learn the word features of one bucket of last words. Returns the count of each and the log10 probability of each token's class."""
    table = table.sort_by("chunk")
    told, words_per_row = chunks.unpacked(table, "keys", HISTORY)
    token, tokens_per_row = chunks.unpacked(table, "more", np.uint32)
    words, index, which = np.unique(told["word"], return_index=True, return_inverse=True)
    of = np.repeat(which, told["times"])
    counts = np.bincount(of, token >> 6 & 1, len(words))
    # equal tokens after equal words are learned as one
    different, same, times = np.unique(of.astype(np.uint64) << np.uint64(32) | token, return_inverse=True, return_counts=True)
    of, token = (different >> np.uint64(32)).astype(np.int64), (different & np.uint64(0xFFFFFFFF)).astype(np.int64)
    context = (token >> 7 & 63) * SIDE + told["one"][index][of]
    ends = np.cumsum(np.bincount(of, minlength=len(words)))
    cut = np.append(0, ends[np.append(np.diff(ends // TOGETHER) > 0, True)]) if len(ends) else [0]
    found = [fit_words(words[of[a:b]], context[a:b], token[a:b], times[a:b], odds, updates) for a, b in zip(cut[:-1], cut[1:], strict=True)]
    scores = (np.concatenate([np.zeros(0), *found]) / np.log(10)).astype(np.float16)[same]
    cuts = [np.append(0, np.cumsum(k)) for k in (words_per_row, tokens_per_row)]
    counts = np.minimum(counts, 2**32 - 1).astype(np.uint32)[which]
    return chunks.answer_rows(table.column("chunk").to_numpy(), table.column("bucket").to_numpy(), chunks.cut_up(counts, cuts[0]), chunks.cut_up(scores, cuts[1]))


def frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and counts of the words that are too frequent to be learned together."""

    def pick(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for hashes, times in zip(table.column(0).to_pylist(), table.column(1).to_pylist(), strict=True):
                h, c = np.frombuffer(hashes, np.int64), np.frombuffer(times, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(h[c > TOGETHER]), pa.array(c[c > TOGETHER])], ["h", "c"])

    rows = counts.select("keys", "more").mapInArrow(pick, "h long, c long").collect()
    hashes, times = np.array([r.h for r in rows], np.int64).view(np.uint64), np.array([r.c for r in rows], np.int64)
    order = np.argsort(hashes)
    return hashes[order], times[order]


def score_texts(docs: DataFrame, held_out: Column, updates: int = 20, chunk_bytes: int = 8 << 20, word_updates: int = 6) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    base_score is the smoothed unigram log10 probability of the text, score the model's. Both learn
    from all documents that are not held out. A null or blank text is the end token alone. A document
    whose held_out is null counts as not held out. Repeated rows each give a row; an empty table
    gives an empty result. The class features take `updates` gradient updates, the word features `word_updates`.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    dealt, n = chunks.in_chunks(docs, chunk_bytes, keep_row=True)
    learned = docs.where(~F.col("held_out"))
    counts = materialize(count_words(learned, n))
    own, tokens, words = summary(counts)
    frequent = frequent_words(counts)
    train_tokens, distinct = int(tokens.sum()), int(words.sum())
    odds = decisions(log_probabilities(train(learned, own, tokens, updates)))
    in_class = np.log10(tokens + 0.5 * (words + 1))

    def send(key: tuple, table: pa.Table) -> pa.Table:
        table = chunks.in_order(table)
        t = Tokens(table.column("text"))
        learn = ~pa.compute.struct_field(table.column("row"), "held_out").to_numpy()
        return Histories(t, own, frequent, n).packed(key[0].as_py(), np.repeat(learn, t.per_row))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = chunks.in_order(table)
        t = Tokens(table.column("text"))
        histories = Histories(t, own, frequent, n)
        count, by_history = histories.returned(answers)
        within = np.log10(count + 0.5)
        first, kind = t.first[:-1], histories.kind
        base = np.add.reduceat(within, first) - t.per_row * np.log10(train_tokens + 0.5 * (distinct + 1))
        full = np.add.reduceat(by_history + np.where(kind < ENDINGS, within - in_class[kind], 0.0), first)
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "held_out": pa.compute.struct_field(table.column("row"), "held_out"),
                "n_tokens": pa.array(t.per_row.astype(np.int64)),
                "n_known": pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
                "train_tokens": pa.array(np.full(table.num_rows, train_tokens)),
                "base_score": pa.array(base),
                "score": pa.array(full),
            }
        )

    grouped = dealt.groupBy("chunk")
    told = grouped.applyInArrow(lean_groups(send), chunks.ANSWER)
    answers = told.groupBy("bucket").applyInArrow(lean_groups(lambda table: learn_words(table, odds, word_updates)), chunks.ANSWER)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return grouped.cogroup(answers.groupBy("chunk")).applyInArrow(lean_groups(score), schema)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unigram and maximum-entropy scores of every document; a fifth of the ids is held out from learning."""
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
