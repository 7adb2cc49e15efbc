"""Finds benchmark questions in documents, also when their numbers, names and units were changed.

Both sides are reduced to templates: words without punctuation or case, in which every number,
unit and name is a typed placeholder. Windows of the templates are matched by hash; those with too
few literal words to tell a question by are matched by their actual words instead. A document
may hold a question several times, each time with other values. It counts if the slots of one
occurrence agree: wherever the question repeats a value, that occurrence repeats its own, and
different values stay different.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.memory import lean_batches
from panelcast.llm.spans import slices, span_hashes, text_bytes

WINDOW = 8
MIN_LITERALS = 4
UNITS = "mm cm m km mi mile miles inch inches ft foot feet yard yards mg g kg gram grams lb lbs pound pounds oz ml l liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent degree degrees mph kmh".split()
#: Words that are no names when a capital letter only shows that a sentence begins.
OPENERS = "a an the this that these those there here he she it they we you i his her its their our my your who what when where which why how if in on at by for from to of with after before during between each every all some both one two three no not and or but so then now as is are was were do does did can could would should has have had while suppose let find solve calculate compute determine given show prove write explain choose select".split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))

_UPPER, _DIGIT, _WORD = (np.zeros(256, bool) for _ in range(3))
_UPPER[65:91] = _DIGIT[48:58] = True
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_STOP = np.isin(np.arange(256), list(b".!?\n:"))


class Templates:
    """Words of a column of texts with their template hashes, own hash, row and place in the row."""

    def __init__(self, texts: pa.ChunkedArray | pa.Array):
        data, offsets = text_bytes(texts)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _WORD[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        lower = np.where(_UPPER[data], data + 32, data).astype(np.uint8)
        self.start, self.row = start, np.searchsorted(offsets, start, "right") - 1
        self.value = span_hashes(lower, start, end)
        digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
        stops = np.concatenate([[0], np.cumsum(_STOP[data])])
        previous = np.concatenate([[0], end[:-1]])
        begins = np.concatenate([[True], self.row[1:] != self.row[:-1]])[: len(start)] | (stops[start] > stops[previous[: len(start)]])
        self.begins = np.append(begins, True)
        self.small = ~_UPPER[data[start]]
        self.plain = np.select([digits[end] > digits[start], np.isin(self.value, _hashes(UNITS))], [NUMBER, UNIT], self.value)
        name = np.zeros(len(start), bool)
        if len(start):
            name = ~self.small & (end - start > 1) & ~_UPPER[data[np.minimum(start + 1, len(data) - 1)]] & (self.plain > UNIT)
            name[name] = ~np.isin(self.value[name], _hashes(OPENERS))
        self.named = np.where(name, NAME, self.plain)
        self.inner = np.where(name & ~begins, NAME, self.plain)
        self.per_row = np.bincount(self.row, minlength=len(offsets) - 1)
        self.first = np.concatenate([[0], np.cumsum(self.per_row)])
        self.place = np.arange(len(start)) - self.first[self.row]

    def windows(self, n: int, least: int = MIN_LITERALS) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the runs of n words in one text; a run may have up to three hashes.

        The first keeps names as case-folded words, so that copies in another case are found; if the
        run has fewer than `least` literal words, it is that of its actual words. The others have
        placeholders for all names, and for those inside sentences only, as a capital letter at the
        start may also belong to a common word. Runs shorter than `least` must be whole sentences or
        lines, as they say too little inside one.
        """
        at = np.flatnonzero(self.place + n <= self.per_row[self.row])
        if n < least:
            at = at[self.begins[at] & self.begins[at + n]]

        def held(flags: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags)])
            return sums[at + n] - sums[at]

        few = held(self.plain > UNIT) < least
        h = span_hashes(self.plain, at, at + n)
        h[few] = span_hashes(self.value, at[few], at[few] + n)
        firsts, hashes = [at], [h]
        names, inner = held(self.named != self.plain), held(self.inner != self.plain)
        for template, use in ((self.named, names > 0), (self.inner, (inner > 0) & (inner < names))):
            own = at[use & (held(template > UNIT) >= least)]
            firsts.append(own)
            hashes.append(span_hashes(template, own, own + n))
        return np.concatenate(firsts), np.concatenate(hashes)


def _hashes(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return span_hashes(data, offsets[:-1], offsets[1:])


class Questions:
    """A block of benchmark items with their template windows sorted by hash."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.ids = [i for i, _ in items]
        self.words = Templates(pa.array([t for _, t in items], pa.large_string()))
        in_row = self.words.value ^ (self.words.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        #: Numbers, units and names; a word that the same item also has without a capital is no name.
        self.slot = (self.words.named <= UNIT) & ~((self.words.named == NAME) & np.isin(in_row, in_row[self.words.small]))
        self.least = min(MIN_LITERALS, window)
        short = {int(n) for n in self.words.per_row if 0 < n < window}
        self.index = {}
        for n in {window, *short}:
            at, h = self.words.windows(n, self.least)
            if n < window:  # only whole items that are shorter than a window
                whole = self.words.per_row[self.words.row[at]] == n
                at, h = at[whole], h[whole]
            order = np.argsort(h, kind="stable")
            self.index[n] = h[order], at[order]

    def found(self, texts: pa.ChunkedArray | pa.Array, coverage: float) -> list[tuple[int, int, float, bool]]:
        """(row, item id, matched share of the item's words, verbatim) for each item that a text holds."""
        docs, hits = Templates(texts), []
        for n, (known, places) in self.index.items():
            at, h = docs.windows(n, self.least)
            low = np.searchsorted(known, h)
            met = low < len(known)
            met[met] = known[low[met]] == h[met]
            at, h, low = at[met], h[met], low[met]
            times = np.searchsorted(known, h, "right") - low
            which = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum()) if len(at) else low
            span = np.arange(n)
            hits.append(((np.repeat(at, times)[:, None] + span) * len(self.words.row) + places[which][:, None] + span).ravel())
        total = len(self.words.row)
        doc, own = np.divmod(np.unique(np.concatenate(hits)), max(total, 1))
        row, items = docs.row[doc].astype(np.int64), len(self.ids)
        met = np.unique(row * total + own)
        groups, words = np.unique(met // max(total, 1) * items + self.words.row[met % max(total, 1)], return_counts=True)
        enough = groups[words >= coverage * self.words.per_row[groups % items]] if len(groups) else groups
        key = row * items + self.words.row[own]
        order = np.argsort(key, kind="stable")
        out = []
        for group, a, b in zip(enough.tolist(), np.searchsorted(key[order], enough), np.searchsorted(key[order], enough, "right"), strict=True):
            at, item = divmod(group, items)
            if best := self._fullest(own[order[a:b]], doc[order[a:b]], docs, int(self.words.per_row[item]), coverage):
                out.append((at, self.ids[item], *best))
        return out

    def _fullest(self, own: np.ndarray, doc: np.ndarray, docs: Templates, size: int, coverage: float) -> tuple[float, bool] | None:
        """(share, verbatim) of the fullest occurrence of an item whose slots agree, from its matched words in one text.

        An occurrence lies around one offset between text and item. It may be shifted by up to half
        the item's length where words were put in or left out, and pairs each word once, nearest
        offset first. One that is interrupted for longer counts if all matches in the text agree.
        """
        offset = doc - own
        order = np.argsort(offset, kind="stable")
        own, doc, offset = own[order], doc[order], offset[order]
        found = []
        if _consistent(*self._values(own, doc, docs)):
            found.append((len(np.unique(own)) / size, self._verbatim(own, doc, docs)))
        anchors, times = np.unique(offset, return_counts=True)
        low, high = np.searchsorted(offset, anchors - size // 2), np.searchsorted(offset, anchors + size // 2, "right")
        for k in np.argsort(-times, kind="stable"):
            if (1.0, True) in found:
                break
            if high[k] - low[k] < coverage * size:
                continue
            near = low[k] + np.argsort(np.abs(offset[low[k] : high[k]] - anchors[k]), kind="stable")
            pairs, taken = {}, set()
            for q, d in zip(own[near].tolist(), doc[near].tolist(), strict=True):
                if q not in pairs and d not in taken:
                    pairs[q] = d
                    taken.add(d)
            if len(pairs) >= coverage * size:
                q, d = np.array(list(pairs)), np.array(list(pairs.values()))
                if _consistent(*self._values(q, d, docs)):
                    found.append((len(pairs) / size, self._verbatim(q, d, docs)))
        return max(found, default=None)

    def _values(self, own: np.ndarray, doc: np.ndarray, docs: Templates) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.words.value[own], docs.value[doc], self.slot[own]

    def _verbatim(self, own: np.ndarray, doc: np.ndarray, docs: Templates) -> bool:
        return bool(np.all(self.words.value[own] == docs.value[doc]))


def _consistent(question: np.ndarray, document: np.ndarray, slot: np.ndarray) -> bool:
    """Do the slot values of the question and those of the document map one to one?"""
    pairs = set(zip(question[slot].tolist(), document[slot].tolist(), strict=True))
    return len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def question_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Questions]:
    """The distinct benchmark items in blocks of about block_bytes of text, so that no more is ever sent to a task."""
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    n = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    for block in range(n):
        own = items if n == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == block)
        if rows := own.select("item_id", "text").collect():
            yield Questions([tuple(r) for r in rows], window)


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, window: int = WINDOW, block_bytes: int = 8 << 20) -> DataFrame:
    """(doc_id, item_id, coverage, verbatim) for every benchmark item that a document holds.

    An item is found if, in one of its occurrences, matched windows cover at least `coverage` of its
    words and the slots agree; the fullest such occurrence is reported. Items with equal texts count as the one with the smallest id; items of
    fewer than four words are found where they are a sentence or line of their own. Null and empty
    items match nothing, null and empty documents hold nothing. Repeated
    documents each give their rows. Documents are read once per block of benchmark text.
    """
    schema = "doc_id long, item_id long, coverage double, verbatim boolean"
    own = docs.select(F.col("doc_id").cast("long"), "text")
    result = docs.sparkSession.createDataFrame([], schema)
    for questions in question_blocks(benchmark, window, block_bytes):

        def search(tables: Iterator[pa.RecordBatch], questions: Questions = questions) -> Iterator[pa.RecordBatch]:
            for whole in tables:
                for batch in slices(whole, 1):
                    row, item, share, verbatim = zip(*found, strict=True) if (found := questions.found(batch.column(1), coverage)) else ((), (), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(share, pa.float64()), pa.array(verbatim, pa.bool_())],
                        ["doc_id", "item_id", "coverage", "verbatim"],
                    )

        result = result.unionByName(own.mapInArrow(lean_batches(search), schema))
    return result


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, window: int = WINDOW, block_bytes: int = 8 << 20) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    column = docs.columns.index("text")
    for questions in question_blocks(benchmark, window, block_bytes):

        def clean(tables: Iterator[pa.RecordBatch], questions: Questions = questions) -> Iterator[pa.RecordBatch]:
            for whole in tables:
                for batch in slices(whole, column):
                    keep = np.ones(batch.num_rows, bool)
                    keep[[row for row, *_ in questions.found(batch.column(column), coverage)]] = False
                    yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(lean_batches(clean), docs.schema)
    return docs


def benchmark_decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question and how much of it was found."""
    return contaminated(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
