"""Documents in chunks of neighbouring ids, and questions that chunks put to each other.

Many text operators ask of each of billions of hashes whether it occurs elsewhere. One row per
hash would shuffle several times the text. Here a chunk (a few MB of whole documents) asks once
for each distinct hash: its hashes go out packed by bucket, a bucket compares what all chunks
sent, and the packed answers return to the chunks. A hash that fills a third of the corpus is
thus at most one entry per chunk. The text itself is shuffled once; every pass reads the same
exchange.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANSWER = "chunk int, bucket int, keys binary, more binary"
_LAST = (1 << 63) - 1


def _place(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds lie below the value, by binary search (null: 0)."""
    bits = max(1, len(bounds).bit_length())
    table = F.lit(bounds + [_LAST] * ((1 << bits) - len(bounds)))
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(bits))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.element_at(table, at + step) < value, at + step).otherwise(at))


def in_chunks(docs: DataFrame, chunk_bytes: int = 4 << 20, id_col: str = "doc_id", text_col: str = "text", keep_row: bool = False, per_bucket: int = 1) -> tuple[DataFrame, int]:
    """(chunk, doc_id, text[, row]) dealt out by chunk, and the number of buckets for its questions.

    Chunks are ranges of the id, so an earlier chunk holds only smaller ids. There is one bucket
    (and one partition) for every `per_bucket` chunks. keep_row adds the other columns as one
    struct, whatever their names.
    """
    size = F.octet_length(F.col(text_col))
    total, rows = docs.agg(F.sum(size), F.count(F.lit(1))).first()
    n = int(max(1, min((total or 0) // chunk_bytes + 1, rows)))
    bounds = []
    if n > 1:
        marks = docs.agg(F.percentile_approx(F.col(id_col).cast("long"), [k / n for k in range(1, n)], max(10_000, 20 * n))).first()[0]
        bounds = sorted(set(marks or []))
    doc_id = F.col(id_col).cast("long")
    columns = [_place(doc_id, bounds).alias("chunk"), doc_id.alias("doc_id"), F.col(text_col).alias("text")]
    if keep_row:
        columns.append(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"))
    n = len(bounds) // per_bucket + 1
    return docs.select(*columns).repartition(n, "chunk"), n


def bucket_of(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(34)) % np.uint64(n)).astype(np.int32)


def packed(chunk: int, hashes: np.ndarray, n: int, keys: np.ndarray, more: np.ndarray | None = None) -> pa.Table:
    """One row per bucket with the keys (and further values) that go there, in the given order."""
    bucket = bucket_of(hashes, n)
    order = np.argsort(bucket, kind="stable")
    filled, first = np.unique(bucket[order], return_index=True)
    cut = np.append(first, len(order))
    keys = keys[order]
    more = more[order] if more is not None else None
    return answer_rows(np.full(len(filled), chunk), filled, cut_up(keys, cut), cut_up(more, cut) if more is not None else None)


def cut_up(values: np.ndarray, cut: np.ndarray) -> pa.Array:
    """The values between neighbouring cuts as one binary each."""
    return pa.array([values[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary())


def answer_rows(chunk, bucket, keys: pa.Array, more: pa.Array | None = None) -> pa.Table:
    return pa.table(
        {
            "chunk": pa.array(np.asarray(chunk, np.int32)),
            "bucket": pa.array(np.asarray(bucket, np.int32)),
            "keys": keys,
            "more": more if more is not None else pa.nulls(len(keys), pa.binary()),
        }
    )


def unpacked(table: pa.Table, column: str, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column in row order, and how many each row holds."""
    blobs = [x or b"" for x in table.column(column).to_pylist()]
    return np.frombuffer(b"".join(blobs), dtype), np.array([len(b) for b in blobs], np.int64) // np.dtype(dtype).itemsize


def in_order(table: pa.Table) -> pa.Table:
    """The chunk's documents by id, equal ids by text (null first)."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if table.num_rows > 1 else table



def answered(table: pa.Table, hashes: np.ndarray, n: int) -> np.ndarray:
    """The bit that came back for each hash, given in the order in which packed() got them."""
    order = np.argsort(bucket_of(hashes, n), kind="stable")
    sizes = np.bincount(bucket_of(hashes, n), minlength=n)
    bits = dict(zip(table.column("bucket").to_pylist(), table.column("keys").to_pylist(), strict=True))
    found = np.zeros(len(hashes), bool)
    flat = [np.unpackbits(np.frombuffer(bits[b], np.uint8), count=sizes[b]) for b in np.flatnonzero(sizes)]
    found[order] = np.concatenate(flat).astype(bool) if flat else []
    return found
