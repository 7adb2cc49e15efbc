"""Removal of every long byte string that occurs more than once, by a run-length suffix index.

Suffix-sorting a whole corpus in one place is impossible, and sorting slices of it misses repeats
between slices. So strings that could repeat are brought together first: each string of the
minimum length owns one anchor, the 20-byte gram in it with the smallest hash, and equal strings
own equal anchors. The stretch of text whose strings share an anchor is a fragment. Fragments that
occur twice as they stand are settled by hash; those that share only the anchor go to that
anchor's bucket, where a run-length index of the bucket's fragments gives matching statistics.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import chunks
from panelcast.llm.run_index import longest_elsewhere
from panelcast.llm.spans import Spans, covered, text_bytes

LENGTH = 200
_GRAM = 20
_PART = 1 << 18
_PLACE = np.uint64(0xFFFFFFFF)


class Fragments:
    """Fragments of a column of texts: the first string start, the last, anchor hash and content hash."""

    def __init__(self, texts: pa.ChunkedArray | pa.Array, length: int):
        self.data, self.offsets = text_bytes(texts)
        # fragments lie within one text, so a few texts at a time give the same ones, from arrays that stay in the cache
        part = self.offsets[:-1] // _PART
        cut = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        found = [self._cut(self.offsets[a : b + 1], length) for a, b in zip(cut[:-1], cut[1:], strict=True)]
        self.first, self.last, anchors, contents = (np.concatenate(x) for x in zip(*found, strict=True))
        self.contents, index, self.which, times = np.unique(contents & ~np.uint64(1), return_index=True, return_inverse=True, return_counts=True)
        self.anchors, self.twice, self.example = anchors[index], times > 1, index

    def _cut(self, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last string start, anchor hash and content hash of the fragments of some neighbouring texts."""
        n, grams = offsets[-1] - offsets[0], length - _GRAM + 1
        ends = np.repeat(offsets[1:] - offsets[0], np.diff(offsets))
        starts = np.flatnonzero(np.arange(n) + length <= ends)
        spans = Spans(self.data[offsets[0] : offsets[-1]])
        gram = spans.every(_GRAM)
        least, width = gram & ~_PLACE | np.arange(len(gram)).astype(np.uint64), 1
        while 2 * width <= grams:
            least = np.minimum(least[: len(least) - width], least[width:]) if len(least) > width else least[:0]
            width *= 2
        anchor = (np.minimum(least[starts], least[starts + grams - width]) & _PLACE).astype(np.int64) if len(starts) else starts
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
        first, last = starts[new], starts[np.append(new[1:], True)] if len(starts) else starts
        return first + offsets[0], last + offsets[0], gram[anchor[new]], spans.between(first, last + length)


def _returned(table: pa.Table, hashes: np.ndarray, n: int) -> np.ndarray:
    """The byte that came back for each hash, given in the order in which packed() got them."""
    order = np.argsort(chunks.bucket_of(hashes, n), kind="stable")
    out = np.zeros(len(hashes), np.uint8)
    out[order] = chunks.unpacked(table.sort_by("bucket"), "keys", np.uint8)[0]
    return out


REPEATED, SEND = 1, 2


def _compare_fragments(table: pa.Table) -> pa.Table:
    """Per fragment: REPEATED if it occurs twice as it stands; SEND if its anchor has other fragments too and it is the first of its kind."""
    content, sizes = chunks.unpacked(table, "keys", np.uint64)
    anchor, _ = chunks.unpacked(table, "more", np.uint64)
    _, first, which, times = np.unique(content >> np.uint64(1), return_index=True, return_inverse=True, return_counts=True)
    twice = (times > 1) | (np.bincount(which, content & np.uint64(1)) > 0)
    _, shared = np.unique(anchor[first], return_inverse=True)
    kinds = np.bincount(shared)[shared]
    code = twice[which].astype(np.uint8) * np.uint8(REPEATED)
    code[first[kinds > 1]] |= SEND
    return chunks.answer_rows(table.column("chunk").to_numpy(), table.column("bucket").to_numpy(), chunks.cut_up(code, np.concatenate([[0], np.cumsum(sizes)])))


def _match_fragments(table: pa.Table, length: int) -> pa.Table:
    """Per byte of the fragments in a bucket: does a string of `length` bytes from here start elsewhere too?"""
    own = table.filter(pa.compute.is_valid(table.column("keys")))
    sizes, per_row = chunks.unpacked(own, "keys", np.int32)
    text, bytes_per_row = chunks.unpacked(own, "more", np.uint8)
    met = longest_elsewhere(text, sizes.astype(np.int64)) >= length
    cut = np.concatenate([[0], np.cumsum(bytes_per_row)])
    bits = pa.array([np.packbits(met[a:b]).tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary())
    answers = chunks.answer_rows(own.column("chunk").to_numpy(), own.column("bucket").to_numpy(), bits)
    return pa.concat_tables([answers, table.filter(pa.compute.is_null(table.column("keys")))])


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = 2 << 20) -> DataFrame:
    """Each document without the bytes of any `length`-byte string that also starts anywhere else.

    All occurrences go, the first included; strings lie within one document and are judged on the
    input. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (binary, since
    a cut may fall inside a character) and kept_sha256.

    A null text counts as empty. Repeated rows are separate documents, so long equal texts vanish.
    An empty table gives an empty result.
    """
    dealt, n = chunks.in_chunks(docs, chunk_bytes, id_col, text_col)
    grouped = dealt.groupBy("chunk")

    def order_to_send(f: Fragments, code: np.ndarray) -> np.ndarray:
        send = np.flatnonzero(code & SEND)
        return send[np.argsort(chunks.bucket_of(f.anchors[send], n), kind="stable")]

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        f = Fragments(chunks.in_order(table).column("text"), length)
        return chunks.packed(key[0].as_py(), f.anchors, n, f.contents | f.twice.astype(np.uint64), f.anchors)

    def send(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        f = Fragments(chunks.in_order(table).column("text"), length)
        chunk = (key[0] if key[0].as_py() is not None else key[1]).as_py()
        code = _returned(answers, f.anchors, n)
        sent = order_to_send(f, code)
        first, stop = f.first[f.example[sent]], f.last[f.example[sent]] + length
        buckets, begin = np.unique(chunks.bucket_of(f.anchors[sent], n), return_index=True)
        cut = np.append(begin, len(sent))
        texts = [b"".join(f.data[x:y].tobytes() for x, y in zip(first[a:b], stop[a:b], strict=True)) for a, b in zip(cut[:-1], cut[1:], strict=True)]
        own = chunks.answer_rows(np.full(len(buckets), chunk), buckets, chunks.cut_up((stop - first).astype(np.int32), cut), pa.array(texts, pa.binary()))
        return pa.concat_tables([own, chunks.answer_rows([chunk], [chunk % n], pa.nulls(1, pa.binary()), pa.array([code.tobytes()], pa.binary()))])

    def cut_out(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = chunks.in_order(table)
        f = Fragments(table.column("text"), length)
        own = pa.compute.is_valid(answers.column("keys"))
        code = np.frombuffer(answers.filter(pa.compute.invert(own)).column("more")[0].as_py(), np.uint8)
        sent = order_to_send(f, code)
        sizes = f.last[f.example[sent]] + length - f.first[f.example[sent]]
        bits = answers.filter(own).sort_by("bucket").column("keys").to_pylist()
        buckets, begin = np.unique(chunks.bucket_of(f.anchors[sent], n), return_index=True)
        per_bucket = np.add.reduceat(sizes, begin) if len(sent) else sizes
        met = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=c) for b, c in zip(bits, per_bucket, strict=True)] or [np.zeros(0, np.uint8)])
        starts = np.zeros(len(f.data) + 1, np.int64)
        whole = (code[f.which] & REPEATED) > 0
        np.add.at(starts, f.first[whole], 1)
        np.add.at(starts, f.last[whole] + 1, -1)
        starts = np.cumsum(starts)[:-1] > 0
        # a fragment that was sent and is not repeated as a whole has a single occurrence
        offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts[(np.repeat(f.first[f.example[sent]], sizes) + offset)[met > 0]] = True
        gone = covered(np.flatnonzero(starts), length, len(f.data))
        new = gone & ~np.append(False, gone[:-1])[: len(gone)]
        new[f.offsets[:-1][f.offsets[:-1] < len(gone)]] = gone[f.offsets[:-1][f.offsets[:-1] < len(gone)]]
        sums, runs = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(new))
        kept = [f.data[a:b][~gone[a:b]].tobytes() for a, b in zip(f.offsets[:-1], f.offsets[1:], strict=True)]
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_bytes": pa.array(np.diff(f.offsets)),
                "n_removed": pa.array(np.diff(sums[f.offsets]).astype(np.int64)),
                "n_spans": pa.array(np.diff(runs[f.offsets]).astype(np.int64)),
                "kept": pa.array(kept, pa.binary()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            }
        )

    compared = grouped.applyInArrow(ask, chunks.ANSWER).groupBy("bucket").applyInArrow(_compare_fragments, chunks.ANSWER)
    sent = grouped.cogroup(compared.groupBy("chunk")).applyInArrow(send, chunks.ANSWER)
    matched = sent.groupBy("bucket").applyInArrow(lambda table: _match_fragments(table, length), chunks.ANSWER)
    return grouped.cogroup(matched.groupBy("chunk")).applyInArrow(cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def suffix_array_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its bytes, how many belong to a repeated 200-byte string, and a digest of the rest."""
    return remove_repeated_strings(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("kept")
