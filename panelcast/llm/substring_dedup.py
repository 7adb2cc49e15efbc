"""Removal of word passages that occurred earlier, found through fixed-block anchors.

Every document is cut into non-overlapping reference blocks of half a window; all rolling blocks
probe them. A repeated window always holds one whole reference block of its other occurrence, so
only windows around a hit can repeat. Those are extended to exact windows and compared by a
64-bit hash of their words; overlapping repeats merge into maximal repeated passages.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import chunks
from panelcast.llm.memory import lean_groups
from panelcast.llm.spans import Words, covered

WINDOW = 20


def _blocks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First words of all rolling blocks, their distinct hashes, which of those each has, and the keys to send."""
    at, h = words.windows(size)
    distinct, which, times = np.unique(h, return_inverse=True, return_counts=True)
    reference = np.zeros(len(distinct), bool)
    reference[which[words.place[at] % size == 0]] = True
    flags = reference.astype(np.uint32) | ((times > 1).astype(np.uint32) << np.uint32(1))
    return at, distinct, which, (distinct.astype(np.uint32) & np.uint32(0xFFFFFFFC)) | flags


def _anchors_met(table: pa.Table) -> pa.Table:
    """For each block sent to a bucket: does it occur twice or more, at least once as a reference block?"""
    keys, sizes = chunks.unpacked(table, "keys", np.uint32)
    _, which, times = np.unique(keys >> np.uint32(2), return_inverse=True, return_counts=True)
    reference = np.bincount(which, keys & np.uint32(1)) > 0
    twice = (times > 1) | (np.bincount(which, keys & np.uint32(2)) > 0)
    return _bits(table, (reference & twice)[which], sizes)


def _bits(table: pa.Table, found: np.ndarray, sizes: np.ndarray) -> pa.Table:
    cut = np.concatenate([[0], np.cumsum(sizes)])
    bits = pa.array([np.packbits(found[a:b]).tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary())
    return chunks.answer_rows(table.column("chunk").to_numpy(), table.column("bucket").to_numpy(), bits)


def _candidates(words: Words, hit: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows that hold an anchor. hit: by first word of a block."""
    at, h = words.windows(window)
    hits = np.concatenate([[0], np.cumsum(hit)])
    near = hits[at + window - window // 2 + 1] > hits[at]
    return at[near], h[near]


def _seen_before(table: pa.Table) -> pa.Table:
    """For each window sent to a bucket: does an earlier chunk hold it? Forwarded rows pass."""
    own = table.filter(pa.compute.is_null(table.column("more")))
    keys, sizes = chunks.unpacked(own, "keys", np.uint64)
    chunk = np.repeat(own.column("chunk").to_numpy(), sizes)
    distinct, which = np.unique(keys, return_inverse=True)
    earliest = np.full(len(distinct), np.iinfo(np.int32).max, np.int32)
    np.minimum.at(earliest, which, chunk)
    return pa.concat_tables([_bits(own, chunk > earliest[which], sizes), table.filter(pa.compute.is_valid(table.column("more")))])


def _without(text: bytes, start: np.ndarray, end: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without its runs of words that are gone; white space around a run stays."""
    edge = np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))
    cuts = zip([0, *end[np.flatnonzero(edge < 0) - 1].tolist()], [*start[np.flatnonzero(edge > 0)].tolist(), len(text)], strict=True)
    return b"".join(text[a:b] for a, b in cuts)


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", keep_row: bool = False, chunk_bytes: int = 2 << 20) -> DataFrame:
    """Each document without the words of any `window`-word run that starts earlier in the collection.

    Earlier means in a smaller id, or in the same text further left; windows are judged on the
    input. Returns doc_id, n_words, n_removed, kept_text (the text as it was, with only the removed
    passages cut out) and kept_sha256 (of the kept words joined by one space); keep_row adds the
    other input columns as the struct `row`.

    A null or blank text has no words; the kept_text of null is empty. A null id counts as the smallest. Rows that share an id are separate documents
    in order of their text, so the second of two equal rows loses every window. An empty table
    gives an empty result.
    """
    block = window // 2
    dealt, n = chunks.in_chunks(docs, chunk_bytes, id_col, text_col, keep_row, per_bucket=4)
    grouped = dealt.groupBy("chunk")

    def ask_blocks(key: tuple, table: pa.Table) -> pa.Table:
        _, distinct, _, keys = _blocks(Words(chunks.in_order(table).column("text")), block)
        return chunks.packed(key[0].as_py(), distinct, n, keys)

    def ask_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        words = Words(chunks.in_order(table).column("text"))
        at, distinct, which, _ = _blocks(words, block)
        hit = np.zeros(len(words.start), bool)
        hit[at] = chunks.answered(answers, distinct, n)[which]
        chunk = (key[0] if key[0].as_py() is not None else key[1]).as_py()
        distinct = np.unique(_candidates(words, hit, window)[1])
        anchors = chunks.answer_rows([chunk], [chunk % n], pa.array([b""], pa.binary()), pa.array([np.packbits(hit).tobytes()], pa.binary()))
        return pa.concat_tables([chunks.packed(chunk, distinct, n, distinct), anchors])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = chunks.in_order(table)
        words = Words(table.column("text"))
        forwarded = pa.compute.is_valid(answers.column("more"))
        hit = np.unpackbits(np.frombuffer(answers.filter(forwarded).column("more")[0].as_py(), np.uint8), count=len(words.start))
        at, h = _candidates(words, hit, window)
        distinct, first, which = np.unique(h, return_index=True, return_inverse=True)
        before = chunks.answered(answers.filter(pa.compute.invert(forwarded)), distinct, n)[which]
        before |= first[which] < np.arange(len(at))
        gone = covered(at[before], window, len(words.start))
        removed = np.bincount(words.row, gone, minlength=table.num_rows).astype(np.int64)
        kept, digests = [], []
        for row in range(table.num_rows):
            text = words.text(row)
            own = text.split()
            if removed[row]:
                of_row = slice(words.first[row], words.first[row + 1])
                own = compress(own, ~gone[of_row])
                text = _without(text, words.start[of_row] - words.offsets[row], words.end[of_row] - words.offsets[row], gone[of_row])
            kept.append(text)
            digests.append(hashlib.sha256(b" ".join(own)).hexdigest())
        out = {
            "doc_id": table.column("doc_id"),
            "n_words": pa.array(words.per_row.astype(np.int64)),
            "n_removed": pa.array(removed),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "kept_sha256": pa.array(digests, pa.string()),
        }
        return pa.table(out | ({"row": table.column("row")} if keep_row else {}))

    blocks = grouped.applyInArrow(lean_groups(ask_blocks), chunks.ANSWER)
    anchors = blocks.groupBy("bucket").applyInArrow(lean_groups(_anchors_met), chunks.ANSWER)
    windows = grouped.cogroup(anchors.groupBy("chunk")).applyInArrow(lean_groups(ask_windows), chunks.ANSWER)
    seen = windows.groupBy("bucket").applyInArrow(lean_groups(_seen_before), chunks.ANSWER)
    schema = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    if keep_row:
        schema += f", row {dealt.schema['row'].dataType.simpleString()}"
    return grouped.cogroup(seen.groupBy("chunk")).applyInArrow(lean_groups(cut), schema)


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier 20-word passage, and a digest of the rest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents, with the same columns, after repeated passages are cut out of their texts."""
    cut = remove_repeats(docs, keep_row=True)
    return cut.select(*(F.col("kept_text").alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
