"""Token counts of whole texts under a byte-level BPE tokenizer file.

Huge documents are encoded in overlapping chunks. Where the encodings of two neighbours both end
a pre-token at the same place, away from the end of the left chunk, everything before it is
final in the left chunk and everything after it in the right one, so the counts are spliced
there. Without such a place the left chunk is widened until one appears.

Other documents are encoded in pieces cut before a single space between visible characters, where
this family of tokenizers always ends a pre-token; a task encodes each distinct piece once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Encoding, Tokenizer

from panelcast.llm.spans import slices

PIECE = re.compile(r"(?<=\S)(?= \S)")
REMEMBERED = 500_000


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[Tokenizer, dict[str, int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return Tokenizer.from_file(path), {}


def _pretoken_ends(encoding: Encoding, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pre-tokens end in the whole text, and the chunk's tokens up to there."""
    words = np.array([-1 if w is None else w for w in encoding.word_ids] + [-2])
    last = np.flatnonzero(words[1:] != words[:-1])
    ends = np.array([end for _, end in encoding.offsets], np.int64)
    return ends[last] + start, last + 1


def count_in_chunks(tokenizer: Tokenizer, text: str, size: int, overlap: int) -> int:
    """The number of tokens of one text, from chunks of `size` characters plus `overlap`."""
    margin = 2 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    starts = range(0, len(text), size)
    encoded = tokenizer.encode_batch([text[s : s + size + overlap] for s in starts], add_special_tokens=False)
    total = done = 0
    for k, start in enumerate(starts):
        ends, tokens = _pretoken_ends(encoded[k], start)
        before = tokens[np.searchsorted(ends, done)] if done else 0
        stop = start + size + overlap
        if k + 1 == len(starts):
            return total + len(encoded[k]) - int(before)
        following = _pretoken_ends(encoded[k + 1], starts[k + 1])[0]
        while not len(common := [x for x in np.intersect1d(ends, following) if done < x <= stop - margin]):
            stop += max(overlap, stop - start)
            wider = tokenizer.encode(text[start:stop], add_special_tokens=False)
            if stop >= len(text):
                return total + len(wider) - int(before)
            ends, tokens = _pretoken_ends(wider, start)
        done = int(common[0])
        total += int(tokens[np.searchsorted(ends, done)] - before)
    return total


def _count(tokenizer: Tokenizer, known: dict[str, int], texts: list[str]) -> list[int]:
    pieces = [PIECE.split(t) for t in texts]
    if len(known) > REMEMBERED:
        known.clear()
    new = list({p for own in pieces for p in own if p not in known})
    for i in range(0, len(new), 20_000):
        part = new[i : i + 20_000]
        known.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False)), strict=True))
    return [sum(map(known.__getitem__, own)) for own in pieces]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, huge: int = 1 << 16, overlap: int = 1 << 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than `limit` tokens).

    Texts of over `huge` characters are counted in chunks of half that size. A null text counts as empty: no
    bytes, no tokens. Repeated rows each give a row; an empty table gives an empty result.
    """

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _tokenizer(tokenizer_file)
        for whole in tables:
            for batch in slices(whole, 1):
                texts = [t or "" for t in batch.column(1).to_pylist()]
                counts = np.array(_count(tokenizer, known, [t if len(t) <= huge else "" for t in texts]), np.int64)
                for i, text in enumerate(texts):
                    if len(text) > huge:
                        counts[i] = count_in_chunks(tokenizer, text, huge // 2, overlap)
                sizes = pa.compute.binary_length(batch.column(1).cast(pa.large_binary())).fill_null(0)
                yield pa.RecordBatch.from_arrays([batch.column(0), sizes.cast(pa.int64()), pa.array(counts), pa.array(counts > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"`{text_col}` text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document under the 50k byte-level BPE vocabulary, against a context of 512."""
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
